"""Out-of-sample scoring and the merged-spelling refit against a numpy brute force."""

import datetime

import numpy as np
import pandas as pd
import pytest

from curdle.functions.text import normal_form_text
from curdle.operators.model import fit_demand
from curdle.operators.validation import arrival_cutoff, holdout_report, merged_levels_report
from tests.test_model_and_pricing import dense_fit

FACT_SCHEMA = (
    "product_id bigint, price double, units double, brand string, flavour string, "
    "volume_g double, packsize bigint, loaded_at timestamp_ntz"
)


def _built_fact():
    rng = np.random.default_rng(5)
    start = datetime.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        brand = ["Alder", "Birch", None, "Cedar"][i % 4] if i < 320 else ["Alder", "Dune", None][i % 3]
        flavour = ["plain", "mango", None][i % 3]
        price = None if i % 37 == 0 else float(np.round(rng.uniform(0.5, 4.0), 2))
        volume = None if i % 41 == 0 else float(rng.choice([125.0, 150.0, 500.0]))
        units = float(round(60 - 8 * (price or 0) + rng.normal(0, 5)))
        rows.append((i % 50, price, units, brand, flavour, volume, int(rng.choice([1, 4, 6])),
                     start + datetime.timedelta(hours=i)))
    return rows


def _predict(coef, pdf):
    out = np.full(len(pdf), coef["intercept"])
    for c in ("price", "volume_g", "packsize"):
        out += coef.get(c, 0.0) * pdf[c].astype(float).fillna(0.0).to_numpy()
    for col, prefix in (("brand", "brand"), ("flavour", "flavor")):
        out += pdf[col].map(lambda v: coef.get(f"{prefix}_{v}", 0.0) if isinstance(v, str) else 0.0).to_numpy()
    return out


def test_holdout_matches_brute_force(spark):
    rows = _built_fact()
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    cutoff = datetime.datetime(2024, 1, 14, 8)  # hour 320: later rows bring the unseen brand Dune
    got = holdout_report(fact, cutoff).first()
    pdf = pd.DataFrame(rows, columns=[c.split()[0] for c in FACT_SCHEMA.split(", ")])
    train, test = pdf[pdf.loaded_at < cutoff], pdf[pdf.loaded_at >= cutoff]
    coef, r2_train = dense_fit(train)
    resid = test.units.to_numpy() - _predict(coef, test)
    sse = (resid ** 2).sum()
    sst = ((test.units - test.units.mean()) ** 2).sum()
    assert (got.n_train, got.n_test) == (len(train), len(test))
    assert got.r2_train == pytest.approx(r2_train, rel=1e-9)
    assert got.r2_test == pytest.approx(1 - sse / sst, rel=1e-7)
    assert got.rmse_test == pytest.approx((sse / len(test)) ** 0.5, rel=1e-7)
    assert got.price_slope == pytest.approx(coef["price"], rel=1e-7)
    assert got.n_unseen_test == int((test.brand == "Dune").sum())
    assert got.cutoff == cutoff


def test_arrival_cutoff_is_the_exact_quantile(spark):
    rows = _built_fact()
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    hours = np.array([(r[-1] - datetime.datetime(1970, 1, 1)).total_seconds() for r in rows])
    want = datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=float(np.quantile(hours, 0.8)))
    assert arrival_cutoff(fact, 0.8) == want
    assert holdout_report(fact.limit(0)).count() == 0


def test_merged_levels_refit_equals_fit_on_normalised_text(spark):
    # spelling variants of one brand and one flavour, made up for the test; product 7 spells
    # the accent as e plus a combining grave, product 8 as one precomposed letter
    products = spark.createDataFrame(
        [(1, "Alder", "plain"), (2, " alder ", "Plain "), (3, "ALDER", "mango"), (4, "Birch", "mango"),
         (5, None, "plain"), (6, "Birch", None), (7, "Cre\u0300me", "plain"), (8, "Cr\u00e8me", "mango")],
        "product_id bigint, brand string, flavour string",
    ).selectExpr("product_id", "brand", "flavour", "CAST(125.0 AS DOUBLE) AS volume_g", "CAST(4 AS BIGINT) AS packsize")
    rng = np.random.default_rng(3)
    sales_rows = [
        (int(p), float(np.round(rng.uniform(1, 3), 2)), float(rng.integers(1, 60)))
        for p in rng.integers(1, 10, 300)  # product 9 is absent from the product table
    ]
    sales = spark.createDataFrame(sales_rows, "product_id bigint, price double, units double").selectExpr(
        "product_id", "price", "units", "'2024-01-01' AS date"
    )
    got = {r.variant: r for r in merged_levels_report(sales, products).collect()}
    assert (got["as_stored"].n_brand_levels, got["as_stored"].n_flavour_levels) == (6, 3)
    assert (got["merged"].n_brand_levels, got["merged"].n_flavour_levels) == (3, 2)
    names = {r.product_id: (normal_form_text(r.brand), normal_form_text(r.flavour)) for r in products.collect()}
    pdf = pd.DataFrame(sales_rows, columns=["product_id", "price", "units"])
    pdf["brand"] = pdf.product_id.map(lambda p: names.get(p, (None, None))[0])
    pdf["flavour"] = pdf.product_id.map(lambda p: names.get(p, (None, None))[1])
    pdf["volume_g"] = pdf.product_id.map(lambda p: 125.0 if p in names else None)
    pdf["packsize"] = pdf.product_id.map(lambda p: 4 if p in names else None)
    coef, r2 = dense_fit(pdf)
    assert got["merged"].price_slope == pytest.approx(coef["price"], rel=1e-7)
    assert got["merged"].r2 == pytest.approx(r2, rel=1e-9)


def test_fit_of_an_empty_training_window_is_refused(spark):
    fact = spark.createDataFrame(_built_fact(), FACT_SCHEMA)
    with pytest.raises(ValueError):
        fit_demand(fact.where("loaded_at < TIMESTAMP_NTZ'2000-01-01 00:00:00'"))
