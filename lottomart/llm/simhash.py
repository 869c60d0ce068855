"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Meet in the middle: two fingerprints at most two bits apart both lie within one
bit of some value. So every distinct fingerprint emits itself and its 64
neighbours, and Spark brings equal values together. At most 65 fingerprints can
lie around one value, and all of them are within two bits of each other, which
means that linking each with the next one found there joins them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lottomart.llm.components import connected_components
from lottomart.llm.text import slices
from lottomart.sources.workspace import materialize

SHINGLE = 3
SEED = 42
BITS, RADIUS = 64, 2
CHUNK = 1 << 16


def shingle_hashes(text: str) -> Iterator[bytes]:
    """XXH64 of every three-word shingle, repeats included; fewer words count as one shingle."""
    words = text.encode().lower().split()
    joined = b" ".join(words)
    if len(words) <= SHINGLE:
        return iter([xxhash.xxh64_digest(joined, SEED)] if words else [])
    ends = list(accumulate(map(len, words), lambda at, size: at + 1 + size))
    starts = [0, *(end + 1 for end in ends)]
    return (xxhash.xxh64_digest(joined[a:b], SEED) for a, b in zip(starts, ends[SHINGLE - 1 :], strict=False))


def fingerprint(text: str) -> int:
    """64 bits, each set if it is set in over half of the shingle hashes; 0 without words."""
    hashes, ones, total = shingle_hashes(text), np.zeros(BITS, np.int64), 0
    while some := b"".join(islice(hashes, CHUNK)):
        bits = np.unpackbits(np.frombuffer(some, np.uint8)).reshape(-1, BITS)
        ones += bits.sum(0, dtype=np.int64)
        total += len(bits)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        found = [fingerprint(text or "") for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int64())], ["id", "fingerprint"])


def close_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) between distinct values of ``fingerprint`` (long); whatever is at most two bits apart gets connected."""
    masks = F.array(F.lit(0).cast("long"), *(F.lit(1 << i if i < BITS - 1 else -(1 << i)).cast("long") for i in range(BITS)))
    variants = fingerprints.select("fingerprint", F.explode(F.transform(masks, lambda mask: F.col("fingerprint").bitwiseXOR(mask))).alias("variant"))
    beside = F.lag("fingerprint").over(Window.partitionBy("variant").orderBy("fingerprint"))
    links = variants.select(F.col("fingerprint").alias("a"), beside.alias("b")).where("b is not null").distinct()
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= RADIUS)


def simhash_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, fingerprint (16 hexadecimal digits) and component_id.

    component_id is the smallest id that links between fingerprints at most
    two bits apart reach, or the row's own. Null and empty texts and texts
    without words have fingerprint 0, which is linked like any other. Rows
    that repeat an id are separate documents. A row without an id gets a
    fingerprint, but no links and no component.
    """
    signed = materialize(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(_fingerprints, "id long, fingerprint long"))
    distinct = materialize(signed.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("first")))
    joined = connected_components(close_fingerprints(distinct)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    found = signed.join(grouped.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint", "left")
    return found.select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"),
                        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))


def simhash_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-copies it belongs to."""
    return simhash_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
