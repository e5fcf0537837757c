"""Properties of the summaries and the comparison, on generated books."""

from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators.reconcile import reconcile
from ledgerline.operators.summary import account_summary

ACCOUNTS = st.sampled_from(["A01", "A02", "A03", "Total", " A01", None])
AMOUNTS = st.one_of(st.none(), st.decimals(min_value=-10**6, max_value=10**6, places=2, allow_nan=False))
LINES = st.lists(st.tuples(ACCOUNTS, AMOUNTS, AMOUNTS), min_size=0, max_size=40)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
SCHEMA = "k string, a decimal(24,6), b decimal(24,6)"


def summary(spark, lines, parts=1):
    df = spark.createDataFrame(lines, SCHEMA).repartition(parts)
    return account_summary(df, "k", ["a", "b"])


@SETTINGS
@given(lines=LINES, parts=st.integers(1, 5))
def test_total_is_sum_of_accounts_whatever_the_partitioning(spark, lines, parts):
    s1 = {(r.k, r.is_total): (r.a, r.b) for r in summary(spark, lines, 1).collect()}
    s2 = {(r.k, r.is_total): (r.a, r.b) for r in summary(spark, lines, parts).collect()}
    assert s1 == s2
    accts = [v for (k, t), v in s1.items() if not t]
    assert s1[("Total", True)] == (sum((a for a, _ in accts), D(0)), sum((b for _, b in accts), D(0)))
    assert all(k is not None for k, _ in s1)


@SETTINGS
@given(lines=LINES, other=LINES)
def test_self_comparison_is_zero_and_swap_negates(spark, lines, other):
    r = summary(spark, lines).withColumnRenamed("k", "Account")
    d = summary(spark, other).withColumnRenamed("k", "AccountNumber")
    same = reconcile(r, r.withColumnRenamed("Account", "AccountNumber"), measures=["a", "b"])
    assert same.where((F.col("Difference_a") != 0) | (F.col("Difference_b") != 0) | F.col("Difference_a").isNull()).count() == 0
    fwd = {(x.Account, x.is_total): (x.Difference_a, x.Difference_b) for x in reconcile(r, d, measures=["a", "b"]).collect()}
    back = reconcile(d.withColumnRenamed("AccountNumber", "Account"), r.withColumnRenamed("Account", "AccountNumber"), measures=["a", "b"])
    bwd = {(x.Account, x.is_total): (x.Difference_a, x.Difference_b) for x in back.collect()}
    neg = lambda v: None if v is None else -v
    assert bwd == {k: (neg(a), neg(b)) for k, (a, b) in fwd.items()}
