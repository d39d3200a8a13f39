"""Quality rules whose cutoffs are chosen with a guarantee on wrongly rejected documents.

Every document is counted once: words, characters, symbols, repeated lines and
repeated passages. Rules reject documents whose counts are extreme for their
stratum. How extreme is decided on labelled documents. A part of them puts the
useful cutoffs of all rules in one sequence, those that lose the fewest good
documents first. The others test it: cutoffs are added in this order while an
exact binomial test shows that all of them together reject at most the allowed
share of good documents. The first failure ends the sequence, which therefore
needs no correction for its length; the error level is divided by the number of
strata.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.tables import materialise, read_documents, sort_id

BLANKS = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Each rule rejects documents whose figure is above its cutoff.
RULES = {
    "symbols": "try_divide(n_symbols, n_words)",
    "long_words": "try_divide(word_chars, n_words)",
    "short_words": "-try_divide(word_chars, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_words)",
    "repeated_passages": "try_divide(n_repeat_words, n_words)",
}
# Shares of a stratum's documents above the candidate cutoffs, lenient to strict.
SHARES = (0.001, 0.002, 0.005, 0.01, 0.02, 0.04, 0.07, 0.1, 0.15, 0.2, 0.3, 0.5)
# One in so many labelled documents orders the cutoffs; the others test them.
ORDERING = 4


def repeat_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words lying in windows of ``window`` words (a power of two) found at least twice."""
    if len(words) <= window:
        return 0
    seen: dict[bytes, int] = {}
    rank = np.array([seen.setdefault(w, len(seen)) for w in words])
    span = 1
    while span < window:
        # Number the pairs of neighbouring spans: equal numbers are equal word sequences.
        _, rank = np.unique(rank[:-span] * (rank.max() + 1) + rank[span:], return_inverse=True)
        span *= 2
    starts = np.flatnonzero(np.bincount(rank)[rank] > 1)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def text_counts(text: str | None) -> tuple[int, ...]:
    """The figures of COUNTS for one text; a null text has none of anything."""
    text = text or ""
    data = text.encode()
    words = data.split()
    seen, again = set(), 0
    for line in text.split("\n"):
        if line in seen:
            again += bool(line.strip(BLANKS.decode()))
        seen.add(line)
    blanks = len(data) - len(data.translate(None, BLANKS))
    return (len(words), len(text) - blanks, len(data) - len(data.translate(None, SYMBOLS)), again, repeat_words(words))


def counts(text: Column) -> Column:
    """struct of COUNTS for a text column."""

    @F.arrow_udf("struct<" + ", ".join(f"{c}: long" for c in COUNTS) + ">")
    def counted(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            rows = np.array([text_counts(t.as_py()) for t in texts], dtype=np.int64).reshape(-1, len(COUNTS))
            yield pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(len(COUNTS))], list(COUNTS))

    return counted(text.cast("string"))


def binomial_tail(rejected: int, n: int, share: float) -> float:
    """P(at most ``rejected`` of ``n`` are rejected) if each is with probability ``share``."""
    logs = [math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
            + k * math.log(share) + (n - k) * math.log1p(-share) for k in range(rejected + 1)]
    top = max(logs)
    return min(1.0, math.exp(top) * math.fsum(math.exp(x - top) for x in logs))


def accepted_steps(lost: list[int], n: int, share: float, error: float) -> int:
    """How many steps are taken before one fails the test; ``lost`` counts the good of ``n`` rejected up to each."""
    for step, rejected in enumerate(lost):
        if n == 0 or binomial_tail(rejected, n, share) > error:
            return step
    return len(lost)


def learn_cutoffs(counted: DataFrame, labels: DataFrame, stratum: str, false_rejections: float,
                  error: float) -> dict[str | None, dict[str, float]]:
    """Cutoffs by stratum and rule.

    ``labels`` (doc_id, quality) says which documents are good (1) or bad (0). With probability 1 -
    ``error``, all rules together reject at most ``false_rejections`` of the good
    documents in every stratum. A few rows per stratum reach the driver; strata
    with too few good documents get no cutoffs.
    """
    figures = counted.where("n_words > 0").select(
        "doc_id", F.col(stratum).alias("stratum"), *[F.expr(e).alias(r) for r, e in RULES.items()])
    at = [1 - s for s in SHARES]
    cutoffs = {r["stratum"]: r for r in figures.groupBy("stratum").agg(
        *[F.percentile_approx(rule, at, 10_000).alias(rule) for rule in RULES]).collect()}
    if not cutoffs:
        return {}
    known = materialise(figures.join(
        labels.groupBy("doc_id").agg(F.min("quality").alias("quality")), "doc_id"), "labelled-counts")
    ordering = F.pmod(F.xxhash64("doc_id"), F.lit(ORDERING)) == 0
    rejected = [
        F.count_if((F.col("quality") == q) & (
            F.col(rule) > _lookup({s: r[rule][i] for s, r in cutoffs.items()}, F.col("stratum"))))
        .alias(f"{rule}_{i}_{q}") for rule in RULES for i in range(len(SHARES)) for q in (0, 1)]
    steps = {}
    for row in known.where(ordering).groupBy("stratum").agg(*rejected).collect():
        useful = sorted(
            (row[f"{rule}_{i}_1"], -row[f"{rule}_{i}_0"], rule, float(cutoffs[row["stratum"]][rule][i]))
            for rule in RULES for i in range(len(SHARES)) if row[f"{rule}_{i}_0"] > row[f"{rule}_{i}_1"])
        steps[row["stratum"]] = [(rule, cutoff) for _, _, rule, cutoff in useful]
    table = counted.sparkSession.createDataFrame(
        list(steps.items()), "stratum string, steps array<struct<rule:string,cutoff:double>>")
    figure = F.create_map(*[x for rule in RULES for x in (F.lit(rule), F.col(rule))])
    # The first step that rejects a document, from 1; 0 if none does.
    first = F.array_position(F.transform("steps", lambda s: F.element_at(figure, s["rule"]) > s["cutoff"]), True)
    tested = known.where(~ordering & (F.col("quality") == 1)).withColumnRenamed("stratum", "own")
    lost: dict[str | None, dict[int, int]] = {s: {} for s in steps}
    for row in tested.join(table, F.col("own").eqNullSafe(F.col("stratum"))).groupBy(
            "stratum", first.alias("first")).count().collect():
        lost[row["stratum"]][row["first"]] = row["count"]
    out = {}
    for name, path in steps.items():
        up_to = list(accumulate(lost[name].get(i + 1, 0) for i in range(len(path))))
        taken = accepted_steps(up_to, sum(lost[name].values()), false_rejections, error / len(cutoffs))
        out[name] = {rule: min(c for r, c in path[:taken] if r == rule) for rule in {r for r, _ in path[:taken]}}
    return out


def _lookup(by: dict[str | None, float], stratum: Column) -> Column:
    """The figure of a row's stratum; null where there is none."""
    named = [F.lit(x) for s, v in by.items() if s is not None for x in (s, float(v))]
    found = F.try_element_at(F.create_map(*named), stratum) if named else F.lit(None).cast("double")
    return F.when(stratum.isNull(), F.lit(by.get(None)).cast("double")).otherwise(found)


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", false_rejections: float = 0.02,
          error: float = 0.05) -> DataFrame:
    """(doc_id, COUNTS, base_failed, kept) for every row of ``docs`` (doc_id, text and ``stratum``).

    ``base_failed``: fewer than 20 words, or more than 30% of them in repeated
    passages. Other documents are kept unless a rule of their stratum rejects
    them. ``labels`` has (doc_id, quality), 1 for good documents.
    """
    counted = docs.select("doc_id", F.col(stratum).cast("string").alias("stratum"), counts(F.col("text")).alias("c"))
    counted = materialise(counted.select("doc_id", "stratum", "c.*"), "text-counts")
    base_failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    passed = counted.where(~base_failed)
    cutoffs = learn_cutoffs(passed, labels, "stratum", false_rejections, error)
    rejected = F.lit(False)
    for rule, figure in RULES.items():
        limit = _lookup({s: c[rule] for s, c in cutoffs.items() if rule in c}, F.col("stratum"))
        rejected = rejected | F.coalesce(F.expr(figure) > limit, F.lit(False))
    return counted.select("doc_id", *COUNTS, base_failed.alias("base_failed"), (~base_failed & ~rejected).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))
