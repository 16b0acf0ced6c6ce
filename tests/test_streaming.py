"""Streaming jobs stopped and restarted over arriving files equal the batch results."""

import os
import tempfile

import pytest

from curdle.operators import grouping, pricing
from curdle.operators.fact import FACT_COLUMNS, enrich_sales
from curdle.operators.model import fit_demand
from curdle.sources.tables import read_products, read_sales
from curdle.streaming import jobs
from tests.compare import rows_match


@pytest.fixture(scope="module")
def arrivals(spark, odd_dir):
    """The odd-rows sales split by arrival time into an early and a late delivery."""
    sales = read_sales(spark, odd_dir)
    early = sales.where("loaded_at < timestamp_ntz'2024-01-01 00:00:00'")
    late = sales.where("loaded_at >= timestamp_ntz'2024-01-01 00:00:00'")
    return sales, early, late, read_products(spark, odd_dir)


def _deliver(frame, folder, parts):
    frame.repartition(parts).write.mode("append").parquet(folder)


def _run_twice(spark, arrivals, start):
    """Deliver early files, run, stop; deliver late files, restart from the checkpoint."""
    sales, early, late, products = arrivals
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(base, "in")
    _deliver(early, src, 3)
    ck = os.path.join(base, "ck")
    out = os.path.join(base, "out")
    start(jobs.sales_stream(spark, src, 1), products, out, ck)
    _deliver(late, src, 2)
    start(jobs.sales_stream(spark, src, 1), products, out, ck)
    return out


def test_incremental_load_has_each_row_once(spark, arrivals):
    sales, _, _, products = arrivals
    out = _run_twice(spark, arrivals, lambda s, p, o, c: jobs.incremental_sales_load(s, p, o, c))
    got = spark.read.parquet(out).select(*FACT_COLUMNS).collect()
    want = enrich_sales(sales, products).collect()
    ok, msg = rows_match(got, want)
    assert ok, msg


def test_running_brand_stats_and_revenue(spark, arrivals):
    sales, _, _, products = arrivals
    fact = enrich_sales(sales, products)
    out = _run_twice(spark, arrivals, jobs.streaming_brand_stats)
    ok, msg = rows_match(jobs.latest(spark, out).collect(), grouping.group_stats(fact, "brand").collect())
    assert ok, msg
    out = _run_twice(spark, arrivals, jobs.streaming_revenue_total)
    row = jobs.latest(spark, out).first()
    assert row.n_rows == sales.count()
    assert row.revenue == pytest.approx(grouping.total_revenue(fact).first()[0], rel=1e-12)


def test_running_price_bounds(spark, arrivals):
    sales = arrivals[0]
    out = _run_twice(spark, arrivals, lambda s, p, o, c: jobs.streaming_price_bounds(s, o, c))
    ok, msg = rows_match(jobs.latest(spark, out).collect(), pricing.price_bounds(sales).collect())
    assert ok, msg


def test_running_demand_fit(spark, arrivals):
    sales, _, _, products = arrivals
    out = _run_twice(spark, arrivals, jobs.streaming_demand_fit)
    got = {r.term: r.estimate for r in jobs.latest(spark, out).collect()}
    model = fit_demand(enrich_sales(sales, products))
    want = dict(model.terms()) | {"r2": model.r2}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-8, abs=1e-8), k
