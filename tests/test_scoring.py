"""Scoring with a stored model, the certainty of the price slope, and what-ifs from the fit's sums."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from curdle.operators import scenarios
from curdle.operators.fact import enrich_sales
from curdle.operators.model import DemandModel, collect_moments, fit_demand, solve
from curdle.operators.scoring import as_table, load_model, predicted, save_model, slope_confidence
from curdle.plans import analysis
from curdle.sources.tables import read_products, read_sales

PRODUCTS = "product_id bigint, brand string, flavour string, volume_g double, packsize bigint"
SALES = "product_id bigint, price double, units double, date string"


def plain_prediction(model, row):
    """The model applied to one row in plain Python."""
    total = model.intercept
    for name, slope in model.numeric:
        value = row[name]
        total += slope * (0.0 if value is None or value != value else float(value))
    effects = {(factor, level): effect for factor, level, effect in model.levels}
    return total + sum(effects.get((factor, row[factor]), 0.0) for factor in ("brand", "flavour"))


def test_stored_model_predicts_like_plain_arithmetic(spark, odd_dir, tmp_path):
    fact = enrich_sales(read_sales(spark, odd_dir), read_products(spark, odd_dir))
    model = fit_demand(fact)
    save_model(spark, model, str(tmp_path / "model"))
    rows = predicted(fact, load_model(spark, str(tmp_path / "model")), price=F.col("price")).collect()
    assert len(rows) == fact.count()
    for row in rows[::50]:
        assert row.pred_units == pytest.approx(plain_prediction(model, row), rel=1e-12, abs=1e-9)


def test_plan_does_not_grow_with_levels(spark):
    model = DemandModel(1.0, (("price", -1.0),), tuple(("brand", f"b{i}", float(i)) for i in range(50_000)), None, 1, 1, 1)
    rows = spark.createDataFrame([("b49999", 2.0), ("new", None), (None, 1.0)], "brand string, price double")
    scored = predicted(rows, as_table(spark, model), price=F.col("price"))
    assert sorted(row.pred_units for row in scored.collect()) == [0.0, 1.0, 49_998.0]
    assert len(scored._jdf.queryExecution().optimizedPlan().toString()) < 5_000


def plain_confidence(fact):
    """Slope, clustered error and groups by dense least squares on the whole design."""
    pdf = fact.toPandas()
    others = [pdf[c].astype(float).fillna(0.0) for c in ("volume_g", "packsize")]
    for factor in ("brand", "flavour"):
        others += [(pdf[factor] == level).astype(float) for level in {v for v in pdf[factor] if isinstance(v, str)}]
    others = np.column_stack([np.ones(len(pdf)), *others])
    price, units = pdf["price"].fillna(0.0).to_numpy(), pdf["units"].to_numpy()
    r = price - others @ np.linalg.lstsq(others, price, rcond=None)[0]
    design = np.column_stack([price, others])
    e = units - design @ np.linalg.lstsq(design, units, rcond=None)[0]
    by_product = (r * e).copy()
    sums = [by_product[group].sum() for group in pdf.groupby("product_id", dropna=False).indices.values()]
    return (r @ units) / (r @ r), np.sqrt(np.square(sums).sum()) / (r @ r), len(sums)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_slope_confidence_matches_a_dense_fit(spark, request, which):
    folder = request.getfixturevalue(which)
    (row,) = analysis.price_slope_confidence(spark, folder).collect()
    slope, error, groups = plain_confidence(analysis.fact_table(spark, folder))
    assert row.price_slope == pytest.approx(slope, rel=1e-7) and row.std_error == pytest.approx(error, rel=1e-6)
    assert row.n_groups == groups and row.ci_high - row.ci_low == pytest.approx(2 * 1.96 * error, rel=1e-6)


def test_no_confidence_where_attributes_explain_price(spark):
    products = spark.createDataFrame([(i, f"b{i}", "x", 100.0 * i, 1) for i in range(1, 5)], PRODUCTS)
    sales = spark.createDataFrame([(i, 1.1 * i, 5.0 * i + j, "") for i in range(1, 5) for j in range(6)], SALES)
    row = slope_confidence(sales, products, collect_moments(enrich_sales(sales, products))).first()
    assert (row.std_error, row.ci_low, row.ci_high, row.n_groups) == (None, None, None, 4)


def test_what_ifs_equal_a_row_by_row_sum(spark, odd_dir):
    fact = enrich_sales(read_sales(spark, odd_dir), read_products(spark, odd_dir))
    moments = collect_moments(fact)
    model = solve(moments)
    rows = fact.collect()

    def revenue(row, factor):
        priced = None if row.price is None else factor * row.price
        return 0.0 if priced is None else priced * plain_prediction(model, row.asDict() | {"price": priced})

    sweep = scenarios.promo_revenue_sweep(fact, model, moments=moments).collect()
    observed = sum(row.revenue or 0.0 for row in rows)
    for one in sweep:
        assert one.revenue == pytest.approx(sum(revenue(row, one.factor) for row in rows), rel=1e-9)
        assert one.delta == pytest.approx(one.revenue - observed, rel=1e-9, abs=1e-4)
    for one in scenarios.promo_revenue_by_brand(fact, model, moments=moments).collect():
        own = [row for row in rows if row.brand == one.brand]
        assert one.observed == pytest.approx(sum(row.revenue or 0.0 for row in own), rel=1e-9)
        assert one.promo == pytest.approx(sum(revenue(row, 0.9) for row in own), rel=1e-9)
    compared = {row.scenario: row.revenue for row in scenarios.compare_scenarios(fact, model, moments=moments).collect()}
    assert compared["base"] == pytest.approx(observed, rel=1e-9)
    assert compared["delist_weak_brands"] == pytest.approx(scenarios.delist_revenue(fact).first().revenue, rel=1e-9)
