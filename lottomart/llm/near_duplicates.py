"""Near-duplicate documents by b-bit MinHash.

Bands of full minima propose groups of candidates. Exact copies count once.
Each text is compared with the most central one of its group. Groups that then
still hold several components are compared text by text, by their whole shingle
sets. Groups too large for that are split first, without losing a link: two linked
texts are either both linked with the centre, or they share some of what it lacks,
or both lack some of what it has. So each difference from the centre becomes a new,
smaller group, until every group is small or joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lottomart.llm.components import connected_components
from lottomart.llm.text import BYTE_CODES, LOWER, gram_hashes, mix, owners, slices, span_hashes, text_buffer, words
from lottomart.sources.workspace import materialize

SHINGLE = 5
BANDS, BAND_ROWS, BITS = 24, 4, 4
PER_LONG = 64 // BITS
#: Groups of candidates up to this size are compared text by text; larger ones are split first.
BLOCK = 2048
#: A text counts once for every so many shingles in the size of its groups.
LOAD = 1 << 12
FACTORS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all rows, and n + 1 offsets; fewer words than a shingle count as one."""
    data, rows = text_buffer(texts)
    starts, ends, rows = words(data, rows)
    codes = span_hashes(BYTE_CODES[LOWER[data]], starts, ends)
    row = owners(rows)
    grams = gram_hashes(codes, SHINGLE)
    inside = row[: len(grams)] == row[SHINGLE - 1 :] if len(grams) else np.empty(0, bool)
    short = np.flatnonzero((np.diff(rows) > 0) & (np.diff(rows) < SHINGLE))
    value = np.concatenate([grams[inside], span_hashes(codes, rows[short], rows[short + 1])])
    row = np.concatenate([row[: len(grams)][inside], short])
    order = np.lexsort((value, row))
    value, row = value[order], row[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    return value[new], np.searchsorted(row[new], np.arange(len(rows)))


def _lists(values: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(np.ascontiguousarray(values).view(np.int64).ravel()), values.shape[1]).cast(pa.list_(pa.int64()))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        value, rows = shingle_sets(batch.column("text"))
        size = np.diff(rows)
        full = np.flatnonzero(size)
        minima = np.zeros((len(FACTORS), len(size)), np.uint32)
        identity = np.zeros(len(size), np.uint64)
        if len(full):
            low, high = value.astype(np.uint32), (value >> np.uint64(32)).astype(np.uint32)
            for i, factor in enumerate(FACTORS):
                minima[i, full] = np.minimum.reduceat(low * factor + high, rows[full])
            identity[full] = np.add.reduceat(mix(value), rows[full])
        minima = minima.T.astype(np.uint64)
        bands = np.zeros((len(size), BANDS), np.uint64)
        for j in range(BAND_ROWS):
            bands = mix(bands * np.uint64(31) + minima[:, j::BAND_ROWS] + np.arange(BANDS, dtype=np.uint64))
        low_bits = (mix(minima) & np.uint64(2**BITS - 1)).reshape(len(size), -1, PER_LONG)
        packed = np.bitwise_or.reduce(low_bits << (np.arange(PER_LONG, dtype=np.uint64) * np.uint64(BITS)), axis=2)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(size), pa.array(identity.view(np.int64)), _lists(bands), _lists(packed)],
                                         ["id", "n_shingles", "identity", "bands", "bits"])


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity from two packed signatures, corrected for low bits that agree by chance."""
    def equal(x: Column, y: Column) -> Column:
        differ = x.bitwiseXOR(y)
        for shift in (1, 2):
            differ = differ.bitwiseOR(F.shiftrightunsigned(differ, shift))
        return PER_LONG - F.bit_count(differ.bitwiseAND(F.lit(0x1111111111111111)))
    agree = F.aggregate(F.zip_with(a, b, equal), F.lit(0), lambda total, n: total + n) / len(FACTORS)
    return (agree - 2.0**-BITS) / (1 - 2.0**-BITS)


def _compare(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            mine, my_rows = shingle_sets(batch.column("text"))
            hubs, hub_of = np.unique(np.asarray(batch.column("hub")), return_index=True)
            theirs, their_rows = shingle_sets(batch.column("hub_text").take(pa.array(hub_of)))
            at = np.searchsorted(hubs, np.asarray(batch.column("hub")))
            linked, rest = [], []
            for i in range(batch.num_rows):
                own, hub = mine[my_rows[i] : my_rows[i + 1]], theirs[their_rows[at[i]] : their_rows[at[i] + 1]]
                place = np.minimum(np.searchsorted(hub, own), len(hub) - 1)
                shared = hub[place] == own
                both = int(shared.sum())
                linked.append(100 * both >= percent * (len(own) + len(hub) - both))
                # A text linked with this one differs from it in fewer shingles than this, so one of the first differences is shared.
                lacks = (100 - percent) * len(own) // percent + 1
                more = own[~shared][:lacks]
                if len(more) < lacks:  # much of it is in the centre: a linked text may share only what is missing
                    gone = np.ones(len(hub), bool)
                    gone[place[shared]] = False
                    more = np.concatenate([more, ~hub[gone][: lacks - len(more)]])
                rest.append(mix(more ^ mix(hubs[at[i] : at[i] + 1].astype(np.uint64))).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("hub"), pa.array(linked, pa.bool_()), pa.array(rest, pa.list_(pa.int64()))],
                                             ["node", "hub", "linked", "rest"])
    return compare


def _shared(groups: DataFrame) -> DataFrame:
    """(key, node, load, size) of the groups(key, node, load) that have several members; the size is the sum of their loads."""
    sizes = groups.groupBy("key").agg(F.count("*").alias("members"), F.sum("load").alias("size")).where("members > 1").drop("members")
    return materialize(groups.join(sizes, "key"))


def _centre_pairs(groups: DataFrame, weights: DataFrame) -> DataFrame:
    """(node, hub, load, split) from _shared groups: each member with the heaviest one of its group, and whether any such group is too large."""
    hubs = (groups.join(weights, "node").groupBy("key").agg(F.max(F.struct("weight", (-F.col("node")).alias("hub"))).alias("best"))
            .select("key", (-F.col("best.hub")).alias("hub")))
    return groups.join(hubs, "key").where("node <> hub").groupBy("node", "hub").agg(F.max("load").alias("load"), (F.max("size") > BLOCK).alias("split"))


def _unsettled(groups: DataFrame, components: DataFrame) -> DataFrame:
    """The groups(key, node, load, size) whose members lie in several components; groups with the same members count once."""
    placed = groups.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (placed.groupBy("key", "size").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("sum"))
             .where("least < most").groupBy("size", "sum").agg(F.min("key").alias("key")).select("key"))
    return materialize(groups.join(mixed, "key"))


def _links_inside(percent: int):
    def links(group: pa.Table) -> pa.Table:
        """Each member of a group with the smallest one that it reaches over links inside; rows with one id count as one text."""
        ids, at = np.unique(np.asarray(group["node"]), return_index=True)
        value, rows = shingle_sets(group["text"].combine_chunks().take(pa.array(at)))
        _, place, times = np.unique(value, return_inverse=True, return_counts=True)
        order = np.argsort(place, kind="stable")
        order = order[times[place[order]] > 1]  # shingles of one text only are in no pair
        member, place = owners(rows)[order], np.unique(place[order], return_inverse=True)[1]
        common = np.zeros((len(ids), len(ids)), np.int64)
        for first in range(0, int(place.max(initial=-1)) + 1, LOAD):
            part = slice(*np.searchsorted(place, [first, first + LOAD]))
            has = np.zeros((len(ids), LOAD), np.float32)
            has[member[part], place[part] - first] = 1
            common += (has @ has.T).astype(np.int64)
        size = np.diff(rows)
        linked = (100 + percent) * common >= percent * (size[:, None] + size)
        np.fill_diagonal(linked, True)
        least, before = np.arange(len(ids)), None
        while not np.array_equal(least, before):
            least, before = np.where(linked, least, len(ids)).min(1), least
        moved = least < np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[least[moved]]})
    return links


def near_duplicate_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """One row per input row: id, n_shingles and component_id.

    Documents are linked when ``percent`` of the union of their five-word
    shingle sets is common to both; component_id is the smallest id reachable
    over links. Texts that are null or without words have no shingles and no
    links. Rows with one id count as one document; a row without an id is
    never linked and has no component.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = materialize(docs.mapInArrow(_sign, "id long, n_shingles long, identity long, bands array<long>, bits array<long>"))
    sets = materialize(signed.where("n_shingles > 0 and id is not null").groupBy("identity", "n_shingles")
                       .agg(F.min("id").alias("node"), F.first("bands").alias("bands"), F.first("bits").alias("bits")))
    signatures = sets.select("node", "bits")
    groups = _shared(sets.select(F.explode("bands").alias("key"), "node", F.ceil(F.col("n_shingles") / LOAD).alias("load")))
    # One order of all texts for all groups: a centre never meets its own centre again, so splitting ends.
    weights = materialize(groups.groupBy("node").agg(F.sum("size").alias("weight")))
    texts = materialize(docs.join(weights, F.col("id") == F.col("node"), "left_semi"))
    found, small = [], []
    while not groups.isEmpty():
        pairs = _centre_pairs(groups, weights)
        pairs = materialize(pairs.join(signatures, "node").join(signatures.select(F.col("node").alias("hub"), F.col("bits").alias("hub_bits")), "hub")
                            .where(F.col("split") | (estimated_similarity(F.col("bits"), F.col("hub_bits")) >= percent / 200)).select("node", "hub", "load", "split"))
        compared = materialize(pairs.join(texts.select(F.col("id").alias("node"), "text"), "node")
                               .join(texts.select(F.col("id").alias("hub"), F.col("text").alias("hub_text")), "hub")
                               .mapInArrow(_compare(percent), "node long, hub long, linked boolean, rest array<long>"))
        found.append(compared.where("linked").select(F.col("node").alias("a"), F.col("hub").alias("b")))
        split = _shared(compared.join(pairs.where("split"), ["node", "hub"]).select(F.explode("rest").alias("key"), "node", "load").distinct())
        left = _unsettled(groups.where(F.col("size").between(3, BLOCK)).unionByName(split), materialize(connected_components(reduce(DataFrame.union, found))))
        small.append(left.where(F.col("size") <= BLOCK))
        groups = left.where(F.col("size") > BLOCK)
    if small:
        members = reduce(DataFrame.union, small).select("key", "node")
        found.append(members.join(texts, F.col("id") == F.col("node")).select("key", "node", "text").groupBy("key").applyInArrow(_links_inside(percent), "a long, b long"))
    else:
        found.append(weights.select(F.col("node").alias("a"), F.col("node").alias("b")))
    components = connected_components(reduce(DataFrame.union, found))
    return (signed.select("id", "n_shingles", "identity").join(sets.select("identity", "n_shingles", "node"), ["identity", "n_shingles"], "left")
            .join(components, "node", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "node", "id").alias("component_id")))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near-copies (85 % of shingles in common) it belongs to."""
    groups = near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), percent=85)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, *, percent: int = 80) -> DataFrame:
    """The documents that come first in their group of near-copies, unchanged; documents without words or id stay."""
    groups = near_duplicate_groups(docs, percent=percent)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select([F.col(f"`{c}`") for c in docs.columns])
