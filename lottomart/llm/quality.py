"""Keep or drop documents by weak supervision over quality rules.

Each rule votes good, bad or abstains. Expectation-maximisation over the
counts of vote patterns estimates how reliable every rule is, and the
posterior probability that a document is good decides, instead of a demand
that all rules pass: a rule that often accuses texts which the others approve
of loses its say.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lottomart.llm.text import BYTE_CODES, gram_hashes, owners, repeated, row_sums, slices, span_hashes, text_buffer, words
from lottomart.sources.workspace import materialize

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_shouts")
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 5

#: Name, measured ratio, bad above this, good below that.
RULES = (
    ("symbols", "n_symbols / n_words", 0.1, 0.02),
    ("repeated_words", "n_repeat_words / n_words", 0.2, 0.05),
    ("repeated_lines", "n_dup_lines / n_lines", 0.3, 0.1),
    ("capitals", "n_upper / word_chars", 0.1, 0.05),
    ("exclamations", "n_shouts / n_words", 0.1, 0.02),
    ("long_words", "word_chars / n_words", 6.8, 6.2),
    ("short_words", "n_words / word_chars", 1 / 4.4, 1 / 4.5),
    ("few_words", "30 / n_words", 1.0, 0.6),
)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        data, rows = text_buffer(batch.column("text"))
        starts, ends, at = words(data, rows)
        characters = np.zeros(len(data) + 1, np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=characters[1:])
        breaks = np.union1d(np.flatnonzero(data == 10) + 1, rows)
        breaks = breaks[breaks <= len(data)]
        first, last = breaks[:-1], breaks[1:] - (data[breaks[1:] - 1] == 10) if len(breaks) > 1 else breaks[:0]
        filled = np.searchsorted(starts, last) > np.searchsorted(starts, first)
        first, last = first[filled], last[filled]
        line_row = np.searchsorted(rows, first, side="right") - 1
        again, _ = repeated(line_row, span_hashes(BYTE_CODES[data], first, last))
        row = owners(at)
        grams = gram_hashes(span_hashes(BYTE_CODES[data], starts, ends), WINDOW)
        inside = np.flatnonzero(row[: len(grams)] == row[len(row) - len(grams) :])
        _, shared = repeated(row[inside], grams[inside])
        cover = np.zeros(len(starts) + 1, np.int64)
        np.add.at(cover, inside[shared], 1)
        np.add.at(cover, inside[shared] + WINDOW, -1)
        n = len(rows) - 1
        counts = [np.diff(at), row_sums(characters[ends] - characters[starts], at), row_sums(SYMBOLS[data], rows),
                  np.bincount(line_row[again], minlength=n), row_sums(np.cumsum(cover[:-1]) > 0, at), np.bincount(line_row, minlength=n),
                  row_sums((data >= 65) & (data <= 90), rows), row_sums(data == 33, rows)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, pa.int64()) for c in counts)], ["id", *COUNTS])


def _votes() -> Column:
    """1 for bad, 2 for good, 0 to abstain, as one digit per rule."""
    votes = [F.when(F.expr(f"try_divide({ratio.replace(' / ', ', ')})") > bad, "1")
             .when(F.expr(f"try_divide({ratio.replace(' / ', ', ')})") < good, "2").otherwise("0") for _, ratio, bad, good in RULES]
    return F.concat(*votes)


@dataclass
class RuleModel:
    """What the votes tell about texts and rules.

    ``good`` is the posterior probability of being good for each vote pattern.
    Of the texts it votes on, a rule calls the share ``caught`` of the bad ones
    and the share ``wrong`` of the good ones bad; ``bad_share`` of all texts are bad.
    """

    good: dict[str, float]
    caught: list[float]
    wrong: list[float]
    bad_share: float


def fit_votes(patterns: dict[str, int], *, rounds: int = 1000) -> RuleModel:
    """Estimate by expectation-maximisation, from the counts of vote patterns, how far each rule can be trusted.

    Abstaining tells nothing. A rule counts as no worse than chance, and one
    imagined text per rule and class keeps all shares above zero. The search
    starts from the belief that two votes for bad are right.
    """
    if not patterns:
        return RuleModel({}, [], [], 0.0)
    keys = sorted(patterns)
    votes = np.array([[int(v) for v in key] for key in keys])
    weight = np.array([patterns[key] for key in keys], float)
    against, cast = votes == 1, votes > 0
    bad = np.array([0.02, 0.5, 0.9])[np.minimum(against.sum(1), 2)]
    for _ in range(rounds):
        bad_mass, good_mass = weight * bad, weight * (1 - bad)
        wrong = (good_mass @ against + 0.02) / (good_mass @ cast + 1)
        caught = np.maximum(wrong, (bad_mass @ against + 0.5) / (bad_mass @ cast + 1))
        share = (bad_mass.sum() + 1) / (weight.sum() + 2)
        log = np.log(share / (1 - share)) + against @ np.log(caught / wrong) + (votes == 2) @ np.log((1 - caught) / (1 - wrong))
        new = 1 / (1 + np.exp(-np.clip(log, -500, 500)))
        change, bad = np.abs(new - bad).max(), new
        if change < 1e-9:
            break
    return RuleModel(dict(zip(keys, (1 - bad).tolist(), strict=True)), caught.tolist(), wrong.tolist(), float(share))


def judge_quality(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """One row per input row: its counts, base_failed, good_probability and kept.

    A null text counts as empty. Fewer than ten words, or more than a fifth
    of the words inside repeated five-word windows, fail outright; the vote
    decides the rest. At most 3 ** 8 vote patterns reach the driver.
    """
    counts = materialize(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                         .mapInArrow(_measure, "id long, " + ", ".join(f"{c} long" for c in COUNTS)).withColumn("votes", _votes()))
    learned = fit_votes({row["votes"]: row["count"] for row in counts.groupBy("votes").count().collect()}).good
    session = docs.sparkSession
    posterior = F.broadcast(session.createDataFrame(list(learned.items()), "votes string, good_probability double"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counts.join(posterior, "votes").select(
        F.col("id").alias(id_col), *COUNTS[:5], failed.alias("base_failed"),
        (~failed & (F.col("good_probability") >= least)).alias("kept"), "good_probability", "votes")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
