"""A 13-row input whose demand rule has no noise, so every result can be worked by hand.

units = 40 - 20*price + 0.1*volume_g + 4*packsize + brand{A: 30, B: 0, C: -30}
        + flavour{berry: 6, plain: -6}
"""

import pytest
from pyspark.sql import functions as F

from curdle.operators import grouping, pricing, profiling, scenarios
from curdle.operators.fact import enrich_sales
from curdle.operators.model import fit_full_and_baseline
from curdle.operators.scoring import as_table, predicted

PRODUCTS = [
    (1, "A", "berry", 100.0, 1), (2, "A", "plain", 200.0, 4), (3, "B", "berry", 200.0, 1),
    (4, "B", "plain", 500.0, 2), (5, "C", "berry", 100.0, 4), (6, "C", "plain", 100.0, 1),
]
SALES = [
    (1, 2.0, 50.0, "2024-01-01"), (1, 2.5, 40.0, "2024-01-08"), (1, 3.0, 30.0, "2024-01-15"),
    (2, 1.0, 80.0, "2024-01-01"), (2, 1.5, 70.0, "2024-01-08"), (3, 2.5, 20.0, "2024-01-01"),
    (3, 3.0, 10.0, "2024-01-08"), (4, 2.0, 52.0, "2024-01-01"), (4, 3.0, 32.0, "2024-01-08"),
    (5, 1.0, 22.0, "2024-01-01"), (5, 1.5, 12.0, "2024-01-08"), (6, 0.5, 8.0, "2024-01-01"),
    (6, 0.8, 2.0, "2024-01-08"),
]


@pytest.fixture(scope="module")
def tables(spark):
    products = spark.createDataFrame(PRODUCTS, "product_id bigint, brand string, flavour string, volume_g double, packsize bigint")
    sales = spark.createDataFrame(SALES, "product_id bigint, price double, units double, date string")
    return products, sales, enrich_sales(sales, products)


@pytest.fixture(scope="module")
def models(tables):
    return fit_full_and_baseline(tables[2])


def test_coefficients_are_the_planted_rule(models):
    full, _ = models
    terms = dict(full.terms())
    want = {
        "intercept": 40.0, "price": -20.0, "volume_g": 0.1, "packsize": 4.0, "brand_A": 30.0, "brand_B": 0.0,
        "brand_C": -30.0, "flavor_berry": 6.0, "flavor_plain": -6.0,
    }
    assert set(terms) == set(want)
    for k, v in want.items():
        assert terms[k] == pytest.approx(v, abs=1e-9), k
    assert full.rank == 6


def test_r_squared(models):
    full, base = models
    assert full.r2 == pytest.approx(1.0, abs=1e-12)
    assert round(base.r2, 6) == 0.920369


def test_recommendations(tables, models):
    products, sales, _ = tables
    prices = pricing.round_prices(pricing.recommendations(products, sales, models[0]))
    top = pricing.top_opportunities(prices, None).collect()
    got = [(r.product_id, r.base_units, r.optimal_price, r.pred_units, r.pred_revenue, r.price_rule) for r in top]
    assert got == [
        (2, 100.0, 1.8, 64.0, 115.2, "upper"),
        (4, 92.0, 2.3, 46.0, 105.8, "interior"),
        (1, 90.0, 2.25, 45.0, 101.25, "interior"),
        (3, 70.0, 2.0, 30.0, 60.0, "lower"),
        (5, 42.0, 1.05, 21.0, 22.05, "interior"),
        (6, 18.0, 0.45, 9.0, 4.05, "interior"),
    ]
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5, 6]


def test_revenue_and_promotion(tables, models):
    fact = tables[2]
    assert grouping.total_revenue(fact).first()[0] == pytest.approx(800.60)
    assert round(scenarios.promo_revenue(fact, models[0], 0.9).first()[0], 2) == 819.34
    # no floor on predicted units: doubling every price drives predictions negative
    assert round(scenarios.promo_revenue(fact, models[0], 2.0).first()[0], 2) == -594.40


def test_brand_stats(tables):
    got = {r.brand: tuple(r)[1:] for r in grouping.group_stats(tables[2], "brand").collect()}
    assert got == {
        "A": (54.0, 20.7, 30.0, 80.0, 5),
        "B": (28.5, 18.1, 10.0, 52.0, 4),
        "C": (11.0, 8.4, 2.0, 22.0, 4),
    }


def test_delisting(tables):
    fact = tables[2]
    weak = scenarios.low_performers(fact).collect()
    assert [(r.brand, r.cutoff) for r in weak] == [("C", pytest.approx(14.5))]
    row = scenarios.delist_revenue(fact).first()
    assert row.n_delisted == 1 and row.revenue == pytest.approx(755.0)


def test_quantiles_and_correlation(tables):
    fact = tables[2]
    summary = profiling.numeric_summary(fact, ["units"]).first()
    assert (summary.p05, summary.p50, summary.p99) == (pytest.approx(5.6), pytest.approx(30.0), pytest.approx(78.8))
    corr = {(r.column_a, r.column_b): r.r for r in profiling.correlation_matrix(fact, ["price", "units"]).collect()}
    assert round(corr[("price", "units")], 6) == 0.002190
    assert corr[("units", "price")] == corr[("price", "units")]


def test_compare_scenarios(tables, models):
    rows = {r.scenario: r for r in scenarios.compare_scenarios(tables[2], models[0]).collect()}
    assert rows["base"].delta == 0.0
    assert rows["delist_weak_brands"].revenue == pytest.approx(755.0)
    assert rows["promo_10pct"].delta_pct == pytest.approx(100 * (rows["promo_10pct"].revenue - 800.6) / 800.6)


def test_predictions_ignore_null_and_unseen_levels(spark, models):
    full = models[0]
    rows = spark.createDataFrame(
        [(2.0, 100.0, 1, "unseen", "berry"), (2.0, 100.0, 1, None, "berry"), (1.0, None, None, None, None)],
        "price double, volume_g double, packsize bigint, brand string, flavour string",
    )
    model = as_table(spark, full)
    pred = [r.pred_units for r in predicted(rows, model, price=F.col("price")).collect()]
    assert pred == [pytest.approx(20.0), pytest.approx(20.0), pytest.approx(20.0)]
    only_price = predicted(rows.where("price = 1").select("price"), model, price=F.col("price")).first().pred_units
    assert only_price == pytest.approx(20.0)
