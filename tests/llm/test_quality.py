import re
from collections import Counter

from pyspark.sql import functions as F

from ledgerline.llm.quality import Rule, apply_rules, ordered_by_yield, usual_rules, word_statistics


def brute(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
    covered = {i + j for i in range(len(w) - 7) if seen[tuple(w[i : i + 8])] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), len(w) < 20 or 100 * len(covered) > 30 * len(w)


PROSE = " ".join(f"Word{i} runs" for i in range(60)) + "."


def test_statistics_match_a_plain_count(docs, odd):
    texts = [r.text for r in odd.collect()] + [PROSE, PROSE + "\n" + PROSE, "a b c d e f g h " * 2, "x\ny\nx\n\n \r\nx\r\n", "a# **b |\n|\n|", " ".join(["one two three four five six seven eight nine"] * 3) + " " + PROSE]
    got = apply_rules(docs(texts)).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in got} == {i: brute(t) for i, t in enumerate(texts)}
    assert not any(r.kept and r.base_failed for r in got)


def test_verdicts(docs):
    texts = [PROSE, PROSE.upper(), PROSE.replace(" ", " *** "), " ".join(["1234"] + [str(i) for i in range(60)]), None]
    assert [r.kept for r in sorted(apply_rules(docs(texts)).collect())] == [True, False, False, False, False]
    assert apply_rules(docs([])).count() == 0


def test_rules_that_reject_more_for_less_come_first(docs):
    rows = word_statistics(docs([PROSE] * 50))
    none, all_ = Rule("none", F.lit(False)), Rule("all", F.lit(True))
    assert [r.name for r in ordered_by_yield([none, all_], rows)] == ["all", "none"]


def test_of_rules_that_reject_alike_the_cheaper_comes_first(docs):
    rows = word_statistics(docs([PROSE * 20] * 300))
    slow = Rule("slow", F.length(F.regexp_replace(F.repeat("text", 20), r"\p{L}", "")) > 0)
    cheap = Rule("cheap", F.col("n_words") > 0)
    assert [r.name for r in ordered_by_yield([slow, cheap], rows)] == ["cheap", "slow"]


def test_long_texts_need_no_more_distinct_words(docs):
    rule = [r for r in usual_rules() if r.name == "few distinct words"]
    # made-up texts of 20,000 words, of which 1,000 and 100 are distinct
    texts = [" ".join(f"word{i % n}" for i in range(20_000)) for n in (1_000, 100)]
    rows = word_statistics(docs(texts)).select("doc_id", rule[0].fails.alias("fails")).collect()
    assert {r.doc_id: r.fails for r in rows} == {0: False, 1: True}
