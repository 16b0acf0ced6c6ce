"""Profiling operators against numpy on built rows, including odd values."""

import numpy as np
from pyspark.sql import functions as F
import pytest

from curdle.operators import profiling
from curdle.operators.fact import FACT_COLUMNS
from curdle.operators.quantiles import exact_quantiles
from curdle.plans import profile


def test_exact_quantiles_refine_to_numpy(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.lognormal(0, 2, 3000), np.full(500, 3.25), rng.integers(-5, 5, 400).astype(float)])
    rows = [("a", float(v)) for v in values] + [("b", 1.0), ("b", 2.0)] + [("a", None), ("a", float("nan"))]
    df = spark.createDataFrame(rows, "k string, v double")
    qs = [0.0, 0.05, 0.1, 0.37, 0.5, 0.9, 0.99, 1.0]
    # a tiny range limit forces several refinement passes before the final ranking
    got = exact_quantiles(df, "k", "v", qs, buckets=8, small_range=50)
    assert got["a"][0] == len(values)
    np.testing.assert_allclose(got["a"][1], np.quantile(values, qs), rtol=0, atol=0)
    np.testing.assert_allclose(got["b"][1], np.quantile([1.0, 2.0], qs), rtol=0, atol=0)


def test_weighted_quantiles_equal_expanded_rows(spark):
    rng = np.random.default_rng(11)
    distinct = np.round(rng.normal(10, 4, 600), 1)
    counts = rng.integers(1, 40, distinct.size)
    counts[3] = 5000  # one value carrying a large share of the observations
    rows = [("a", float(v), int(n)) for v, n in zip(distinct, counts)] + [("a", None, 3), ("b", 2.5, 7)]
    df = spark.createDataFrame(rows, "k string, v double, n long")
    qs = [0.0, 0.05, 0.3, 0.5, 0.77, 0.99, 1.0]
    got = exact_quantiles(df, "k", "v", qs, buckets=8, small_range=40, weight="n")
    expanded = np.repeat(distinct, counts)
    assert got["a"][0] == expanded.size
    np.testing.assert_allclose(got["a"][1], np.quantile(expanded, qs), rtol=0, atol=0)
    assert got["b"] == (7, [2.5] * len(qs))


def test_histogram_matches_numpy(spark):
    vals = list(range(21))
    df = spark.createDataFrame([(float(v), 1.0, None) for v in vals] + [(None, 1.0, None)], "x double, c double, e double")
    rows = profiling.histogram(df, ["x", "c"]).collect()
    xs = sorted((r.bin, r.n) for r in rows if r.column_name == "x")
    counts, edges = np.histogram(vals, bins=20)
    assert [n for _, n in xs] == list(counts)
    assert [n for _, n in xs] == [1] * 19 + [2]
    cs = sorted((r.bin, r.lo, r.hi, r.n) for r in rows if r.column_name == "c")
    assert cs[0][1] == 0.5 and cs[-1][2] == 1.5 and sum(r[3] for r in cs) == 22


def test_correlation_edges(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 5.0), (2.0, 3.0, 5.0), (None, 9.0, 5.0), (7.0, None, 5.0), (4.0, 4.0, 5.0)], "a double, b double, k double"
    )
    r = {(x.column_a, x.column_b): x.r for x in profiling.correlation_matrix(df, ["a", "b", "k"]).collect()}
    assert round(r[("a", "b")], 6) == 0.981981
    assert r[("a", "k")] is None and r[("k", "k")] is None
    assert r[("a", "a")] == 1.0


def test_roles_and_category_ratios(spark):
    rows = [(i % 9, i % 10, f"s{i % 20}", f"t{i % 21}") for i in range(210)]
    df = spark.createDataFrame(rows, "n9 bigint, n10 bigint, s20 string, s21 string")
    roles = {c: r for c, _, r in profiling.classify(df)[1]}
    assert roles == {"n9": "numeric_categorical", "n10": "numeric", "s20": "categorical", "s21": "high_cardinality"}
    small = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "v string")
    got = {(r.value, r.n, r.ratio) for r in profiling.category_summary(small, ["v"]).collect()}
    assert got == {("a", 2, 50.0), ("b", 1, 25.0)}


def test_quantile_interpolation(spark):
    df = spark.createDataFrame([(10.0,), (20.0,), (30.0,), (40.0,), (None,)], "v double")
    row = profiling.numeric_summary(df, ["v"]).first()
    assert row.p50 == 25.0 and row.p10 == pytest.approx(13.0) and row["count"] == 4


def test_head_and_tail_follow_the_order(spark):
    df = spark.createDataFrame([(i, f"r{i}") for i in [5, 3, 9, 1, 7, 2, 8]], "k bigint, v string")
    head = [(r.pos, r.k) for r in profiling.head_rows(df, ["k"], 3).collect()]
    tail = [(r.pos, r.k) for r in profiling.tail_rows(df, ["k"], 3).collect()]
    assert head == [(1, 1), (2, 2), (3, 3)]
    assert tail == [(1, 7), (2, 8), (3, 9)]


def test_sketched_roles_equal_exact_roles_at_thresholds(spark):
    rows = [
        (float(i % 9), float(i % 10), f"s{i % 20}", f"t{i % 21}", float(i), f"u{i}", None)
        for i in range(3000)
    ]
    df = spark.createDataFrame(rows, "n9 double, n10 double, s20 string, s21 string, wide double, ids string, empty double")
    n_exact, exact = profiling.classify(df)
    n_fast, fast = profiling.classify(df, exact=False)
    assert n_exact == n_fast == 3000
    assert [(c, r) for c, _, r in exact] == [(c, r) for c, _, r in fast]
    assert dict((c, r) for c, _, r in fast) == {
        "n9": "numeric_categorical", "n10": "numeric", "s20": "categorical", "s21": "high_cardinality",
        "wide": "numeric", "ids": "high_cardinality", "empty": "numeric_categorical",
    }
    # a count is given where the hash bit map leaves the role open, and is then exact
    exact_n = {c: n for c, n, _ in exact}
    assert all(n is None or n == exact_n[c] for c, n, _ in fast)
    assert {c: n for c, n, _ in fast if c in ("n9", "s20", "empty")} == {"n9": 9, "s20": 20, "empty": 0}
    assert [n for c, n, _ in fast if c in ("wide", "ids")] == [None, None]
    chosen, moments = profiling.numeric_columns(df)
    assert chosen == [c for c, _, r in exact if r == "numeric"] == ["n10", "wide"]
    assert moments["wide"] == (3000, 1499.5, pytest.approx(np.std(np.arange(3000), ddof=1)), 0.0, 2999.0)


def test_category_summary_picks_the_exactly_classified_columns(spark):
    rows = [
        (f"b{i % 20}" if i % 7 else None, float(i % 4) if i % 11 else (-0.0 if i % 2 else float("nan")),
         i % 12, f"id{i}", float(i))
        for i in range(2500)
    ]
    df = spark.createDataFrame(rows, "brand string, vol double, pack bigint, name string, x double")
    _, roles = profiling.classify(df)
    chosen = [c for c, _, r in roles if r in ("categorical", "numeric_categorical")]
    assert chosen == ["brand", "vol"]
    auto = sorted(tuple(r) for r in profiling.category_summary(df).collect())
    given = sorted(tuple(r) for r in profiling.category_summary(df, chosen).collect())
    assert auto == given
    vol = {r[1]: r[2] for r in auto if r[0] == "vol"}
    want_zero = sum(1 for i in range(2500) if (i % 11 and i % 4 == 0) or (i % 11 == 0 and i % 2))
    assert vol["0.0"] == want_zero and "-0.0" not in vol
    assert sum(r[2] for r in auto if r[0] == "brand") == sum(1 for i in range(2500) if i % 7)


def test_hash_bits_never_exceed_distinct_values(spark):
    import struct

    # a NaN with a different bit pattern from the usual one, built for the test
    other_nan = struct.unpack("<d", struct.pack("<Q", 0x7FF8000000000123))[0]
    rows = [(0.0, "a"), (-0.0, "a"), (float("nan"), "b"), (other_nan, None), (1.0, "b"), (None, "c")]
    df = spark.createDataFrame(rows, "x double, s string")
    n_rows, bits, _ = profiling._role_pass(df, measure=False)
    exact = df.agg(F.count_distinct("x").alias("x"), F.count_distinct("s").alias("s")).first()
    assert n_rows == 6
    assert bits["x"] <= exact["x"] == 3 and bits["s"] <= exact["s"] == 3


def test_report_shows_the_first_and_the_last_rows(spark, sf001):
    report = profile.profile_report(spark, sf001).collect()
    for section, job in (("head", profile.head_rows), ("tail", profile.tail_rows)):
        rows = job(spark, sf001).select(F.col("pos").cast("string"), F.to_json(F.struct(*FACT_COLUMNS))).collect()
        assert len(rows) == 5
        assert sorted((r.item, r.value) for r in report if r.section == section) == sorted(map(tuple, rows))
