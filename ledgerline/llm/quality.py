"""Quality rules in a short-circuit cascade.

Each rule is a condition on a document's text or word statistics that rejects
it.  A sample gives each rule's cost and the share that it rejects; rules then
run in the order of rejection per cost, and a rejected document meets no later
rule.  All of it is built-in column functions.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WINDOW = 8
#: Documents that the order of the rules is judged by, about.
SAMPLE = 2_000
#: Seconds on the sample below which two rules cost the same.
LEAST = 0.005


@dataclass(frozen=True)
class Rule:
    """Rejects a document where ``fails`` is true (null: it passes)."""

    name: str
    fails: Column


def usual_rules() -> list[Rule]:
    """Rules for running prose in any language that parts words by blanks."""
    n = F.col("n_words")
    return [
        Rule("too short or repetitive", F.col("base_failed")),
        Rule("symbols", F.col("n_symbols") > 0.1 * n),
        Rule("word length", ~F.col("word_chars").between(2 * n, 25 * n)),
        Rule("repeated lines", (F.col("n_dup_lines") > 2) & (F.col("n_dup_lines") > 0.3 * F.size(F.split("text", "\n")))),
        Rule("shouting", F.length(F.regexp_replace("text", r"\P{Lu}+", "")) > 0.5 * F.col("word_chars")),
        Rule("no letters", F.length(F.regexp_replace("text", r"\P{L}+", "")) < 0.5 * F.col("word_chars")),
        # vocabulary grows more slowly than text, so long texts need no more than a fixed number
        Rule("few distinct words", F.size(F.array_distinct("words")) < F.least(0.1 * n, F.lit(500)) + 6),
    ]


def _held(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Number of words in windows that occur at least twice in the text, first occurrences included."""

    def covered(codes: Column) -> Column:
        # sorted by hash, a window is repeated if a neighbour has the same hash
        pairs = F.array_sort(F.transform(codes, lambda c, i: F.struct(c.alias("c"), i.alias("i"))))
        same = lambda p, k, by: F.get(p, k + by)["c"].eqNullSafe(F.get(p, k)["c"])
        places = _held(pairs, lambda p: F.sort_array(F.transform(F.filter(F.transform(p, lambda x, k: F.struct(x["i"].alias("i"), (same(p, k, 1) | same(p, k, -1)).alias("again"))), lambda x: x["again"]), lambda x: x["i"])))
        # a window adds the words up to where the next one begins
        steps = lambda at: F.transform(at, lambda i, k: F.least(F.lit(window), F.coalesce(F.get(at, k + 1) - i, F.lit(window))))
        return F.aggregate(_held(places, steps), F.lit(0).cast("long"), lambda total, x: total + x)

    codes = F.transform(F.sequence(F.lit(1), F.size(words) - (window - 1)), lambda i: F.xxhash64(F.slice(words, i, window)))
    some = _held(codes, lambda c: F.when(F.size(F.array_distinct(c)) < F.size(c), covered(c)).otherwise(F.lit(0).cast("long")))
    return F.when(F.size(words) > window, some).otherwise(F.lit(0).cast("long"))


def word_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (null: empty), its ``words`` and what the rules count."""
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.filter(F.split("text", SPACE + "+"), lambda w: w != ""))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    rows = rows.select(
        "*",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.octet_length("text") - F.octet_length(F.regexp_replace("text", "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        _held(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )
    return rows.withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))


def ordered_by_yield(rules: list[Rule], statistics: DataFrame, sample: int = SAMPLE) -> list[Rule]:
    """The rules by the share of a sample that each rejects per second of its own work, highest first.

    What a rule that does nothing takes is the overhead of a run and doesn't count."""
    total = statistics.select("doc_id").count()
    some = statistics.filter(F.pmod(F.xxhash64(F.lit("rules"), "doc_id"), F.lit(1 << 30)) < int(min(1, sample / max(total, 1)) * (1 << 30))).cache()

    def run(fails: Column) -> tuple[float, float]:
        best, share = float("inf"), 0.0
        for _ in range(3):  # the first run also compiles
            began = time.perf_counter()
            share = some.agg(F.avg(F.coalesce(fails, F.lit(False)).cast("int"))).first()[0] or 0.0
            best = min(best, time.perf_counter() - began)
        return best, share

    try:
        some.count()
        idle, _ = run(F.col("doc_id").isNull())
        worth = {}
        for rule in rules:
            seconds, share = run(rule.fails)
            worth[rule.name] = share / max(seconds - idle, LEAST)
    finally:
        some.unpersist()
    return sorted(rules, key=lambda r: -worth[r.name])


def apply_rules(documents: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Word statistics of each row, and whether it is ``kept``: no rule rejects it.

    The order of the rules changes the work and never the verdict.  Null texts count as empty and fail; repeated rows get equal verdicts; an empty table gives an empty result; other columns are ignored."""
    statistics = word_statistics(documents)
    cascade = F.lit(True)
    for rule in reversed(ordered_by_yield(usual_rules() if rules is None else rules, statistics)):
        cascade = F.when(rule.fails, F.lit(False)).otherwise(cascade)
    return statistics.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", cascade.alias("kept"))


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Quality verdicts on all documents."""
    return apply_rules(spark.read.parquet(f"{sf_dir}/documents.parquet"))
