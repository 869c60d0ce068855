"""Find credentials in texts and tell live-looking ones from copied examples.

Three fixed patterns are always reported. A fourth, any long token that mixes
digits with upper and lower case, is reported only when its value belongs to
one owner and few of its repositories in the whole corpus: an example key from
a manual is copied widely, a leaked one stays where it was made. A document
counts as a repository and its source as the owner. Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lottomart.sources.workspace import materialize

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
MIXED = r"[A-Za-z0-9+/_=-]{20,}"
SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"
KINDS = ("assign", "access", "hex", "mixed")


def _spans(text: Column, kind: int, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Matches of one pattern with code point offsets, from the lengths of matches and of the gaps between them."""
    gaps = F.split(text, pattern, -1)
    found = F.transform(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda m, i: F.struct(F.length(F.get(gaps, i)).alias("gap"), F.length(m).alias("size"), F.regexp_extract(m, pattern, group).alias("value")))
    none = F.array().cast(SPANS)

    def place(done: Column, m: Column) -> Column:
        start = done["at"] + m["gap"]
        end = start + m["size"]
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), m["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).cast(SPANS).alias("spans"))

    placed = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), place, lambda done: done["spans"])
    placed = F.filter(placed, lambda s: F.length(s["value"]) >= least)
    return F.when(text.rlike(pattern), placed).otherwise(none)


def row_key(row_id: Column, text: Column) -> Column:
    """Equal for repeated rows only; never null."""
    return F.xxhash64(row_id, F.coalesce(text, F.lit("")))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", repository_col: str | None = None,
                 owner_col: str = "source", most_repositories: int = 3, most_owners: int = 1) -> DataFrame:
    """One row per input row: its id, row key, counts and spans of credentials.

    Each id is a repository of its own unless ``repository_col`` names another
    column. A null text counts as empty, a null repository or owner as one
    unnamed repository or owner. Repeated rows get equal results. ``n_live``
    counts the distinct credential values of the row found in at most
    ``most_repositories`` repositories and ``most_owners`` owners, ``n_copied``
    the others. Spans are
    (start, kind, end, value), offsets in code points, end exclusive.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    mixed = F.filter(_spans(text, 3, MIXED), lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]"))
    found = materialize(docs.select(
        F.col(id_col).alias("id"), row_key(F.col(id_col), text).alias("row_key"),
        F.coalesce(F.col(repository_col or id_col).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.concat(_spans(text, 0, ASSIGN, 2, 12), _spans(text, 1, ACCESS), _spans(text, 2, HEX), mixed).alias("spans")))
    values = (found.where(F.size("spans") > 0)
              .select("row_key", "repository", "owner", F.explode(F.array_distinct(F.col("spans.value"))).alias("value"))
              .withColumn("value_key", F.sha2("value", 256)))
    counts = [values.groupBy("value_key", name).count().groupBy("value_key").agg(F.count("*").alias(f"n_{name}"))
              for name in ("repository", "owner")]
    live = (counts[0].join(counts[1], "value_key")
            .select("value_key", ((F.col("n_repository") <= most_repositories) & (F.col("n_owner") <= most_owners)).alias("live")))
    verdicts = (values.select("row_key", "value", "value_key").distinct().join(live, "value_key")
                .groupBy("row_key").agg(F.collect_set(F.when(F.col("live"), F.col("value"))).alias("live_values"),
                                        F.count("*").alias("n_values")))
    known = F.coalesce("live_values", F.array().cast("array<string>"))
    return found.join(verdicts, "row_key", "left").select(
        F.col("id").alias(id_col), "row_key",
        F.array_sort(F.filter("spans", lambda s: (s["kind"] < 3) | F.array_contains(known, s["value"]))).alias("spans"),
        F.size(known).cast("long").alias("n_live"),
        (F.coalesce("n_values", F.lit(0)) - F.size(known)).cast("long").alias("n_copied"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials of every document: counts and a digest of the fixed patterns, and all spans as text."""
    found = scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    fixed = F.filter("spans", lambda s: s["kind"] < 3)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"), "n_live", "n_copied")


def redact_secrets(docs: DataFrame, *, mask: str = "[secret]") -> DataFrame:
    """The same rows and columns, with every reported credential value in ``text`` replaced by ``mask``.

    ``n_chars`` is counted anew where the text changed. A null text stays null.
    """
    longest = F.array_sort(F.array_distinct(F.flatten(F.collect_set("spans.value"))),
                           lambda a, b: F.length(b) - F.length(a))
    values = scan_secrets(docs).where(F.size("spans") > 0).groupBy("row_key").agg(longest.alias("values"))
    clean = F.aggregate("v.values", F.col("d.text"), lambda text, value: F.replace(text, value, F.lit(mask)))
    joined = docs.alias("d").join(values.alias("v"), row_key(F.col("d.doc_id"), F.col("d.text")) == F.col("v.row_key"), "left")
    changed = F.col("v.row_key").isNotNull()
    new = {"text": F.when(changed, clean).otherwise(F.col("d.text")),
           "n_chars": F.when(changed, F.length(clean)).otherwise(F.col("d.n_chars"))}
    return joined.select(*(new.get(c, F.col(f"d.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))
