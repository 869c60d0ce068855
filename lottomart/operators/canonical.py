"""Repair of drifting names: pick each key's most frequent spelling.

Voting is two hash aggregates: rows per (key, name) with map-side partial
counts, then one ``min_by`` per key. Nothing is windowed over the fact table,
so a chain that owns a large share of all rows is only a handful of rows by
the time it reaches the per-key step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lottomart.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded
from lottomart.sources.workspace import materialize


def name_votes(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per (key, name); NULL keys and NULL names form their own groups."""
    return df.groupBy(key, name).agg(F.count(F.lit(1)).alias("name_count"))


def _preference(name: str):
    # Most rows first, then real names before NULL, then the smaller name.
    return F.struct(-F.col("name_count"), F.col(name).isNull(), F.col(name))


def canonical_names(df: DataFrame, key: str, name: str, out_name: str = "canonical_name") -> DataFrame:
    """One row per non-NULL key: winning name, its votes and the number of spellings.

    The winner is the name with most rows (NULL counts as a name and can win);
    ties go to the smaller name, NULL last. ``spellings`` counts distinct
    names with NULL counted once.
    """
    votes = name_votes(df.where(F.col(key).isNotNull()), key, name)
    best = F.min_by(F.struct(F.col(name).alias("n"), F.col("name_count").alias("c")), _preference(name))
    return (votes.groupBy(key)
            .agg(best.alias("w"), F.count(F.lit(1)).alias("spellings"))
            .select(key, F.col("w.n").alias(out_name), F.col("w.c").alias("votes"), "spellings"))


def name_variants(df: DataFrame, key: str, name: str) -> DataFrame:
    """Every spelling per non-NULL key with its count, rank and case-variant flag."""
    votes = name_votes(df.where(F.col(key).isNotNull()), key, name)
    w = Window.partitionBy(key).orderBy(F.col("name_count").desc(), F.col(name).asc_nulls_last())
    ranked = votes.withColumn("name_rank", F.row_number().over(w).cast("int"))
    top = F.first(F.col(name)).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    def fold(c):
        return F.lower(F.trim(c))

    variant = F.coalesce((F.col(name) != F.col("_top")) & (fold(F.col(name)) == fold(F.col("_top"))),
                         F.lit(False))
    return (ranked.withColumn("_top", top)
            .select(key, name, "name_count", "name_rank", variant.alias("is_case_variant")))


def apply_canonical(df: DataFrame, winners: DataFrame, key: str, name: str,
                    keep_unmatched: bool = False, drifting_only: bool = False,
                    max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Replace ``name`` by the key's canonical name; the column moves to the end.

    Rows whose key is NULL (or absent from ``winners``) get NULL, unless
    ``keep_unmatched`` keeps their original text. With ``drifting_only`` the
    winners come from ``df`` itself, and only keys with several spellings are
    looked up; all others already have their name. The winners table has one
    row per key, so the row count never changes. It is checkpointed for
    its size check and the join, and broadcast when the check shows it is
    small, otherwise joined by shuffle.
    """
    if drifting_only:
        winners = winners.where("spellings > 1")
    w = winners.select(F.col(key).alias("_k"), F.col("canonical_name").alias("_canon"))
    w = materialize(w)
    joined = df.join(broadcast_if_bounded(w, max_rows), df[key] == F.col("_k"), "left")
    repl = F.coalesce(F.col("_canon"), F.col(name)) if keep_unmatched else F.col("_canon")
    if drifting_only:
        repl = F.when(F.col("_k").isNotNull(), F.col("_canon")).when(df[key].isNotNull(), F.col(name))
    return joined.withColumn("_repl", repl).drop(name, "_k", "_canon").withColumnRenamed("_repl", name)
