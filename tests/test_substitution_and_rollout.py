"""Substitution between products against a dense regression; the order of price changes."""

from statistics import median_low

import numpy as np
import pandas as pd
import pytest

from curdle.operators.rollout import with_running_total
from curdle.operators.substitution import substitution_effect
from curdle.plans import analysis

SALES = "product_id long, price double, units double, date string"
PRODUCTS = "product_id long, brand string, flavour string, volume_g double, packsize long"


def _panel(sales, products):
    """Product-weeks with own and rival price, read row by row."""
    sales = sales.dropna(subset=["product_id", "price"])
    sales = sales[sales["price"] > 0]
    typical = sales.groupby("product_id")["price"].agg(median_low)
    sales = sales[sales["price"] <= 10 * sales["product_id"].map(typical)]
    date = pd.to_datetime(sales["date"].where(sales["date"].str.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?")), format="mixed", errors="coerce")
    sales = sales.assign(week=date.dt.to_period("W-SUN")).dropna(subset=["week"])
    weeks = sales.groupby(["product_id", "week"], as_index=False).agg(units=("units", "sum"), own=("price", "mean"))
    weeks = weeks.merge(products.dropna(subset=["volume_g", "packsize"])[["product_id", "volume_g", "packsize"]], on="product_id")
    rows = []
    for _, group in weeks.groupby(["volume_g", "packsize", "week"]):
        for at in group.index:
            others = group.drop(index=at)["own"]
            if len(others):
                rows.append((*group.loc[at, ["product_id", "week", "units", "own"]], others.mean()))
    return pd.DataFrame(rows, columns=["product_id", "week", "units", "own", "rival"])


def _dense(panel):
    """Slopes and clustered errors from a regression on one indicator per product and week."""
    dummies = pd.get_dummies(panel[["product_id", "week"]].astype(str)).to_numpy(float)
    prices = panel[["own", "rival"]].to_numpy(float)
    units = panel["units"].to_numpy(float)
    apart = prices - dummies @ np.linalg.lstsq(dummies, prices, rcond=None)[0]
    left = units - dummies @ np.linalg.lstsq(dummies, units, rcond=None)[0]
    inverse = np.linalg.inv(apart.T @ apart)
    slopes = inverse @ apart.T @ left
    scores = pd.DataFrame(apart * (left - apart @ slopes)[:, None]).groupby(panel["product_id"].to_numpy()).sum().to_numpy()
    errors = np.sqrt(np.diag(inverse @ scores.T @ scores @ inverse))
    return [slopes[0], errors[0], slopes[1], errors[1], len(panel), panel["product_id"].nunique()]


def test_substitution_matches_a_dense_regression(spark):
    rng = np.random.default_rng(3)
    products = [(i, "b", "f", 100.0 * (1 + i % 3), 4) for i in range(12)] + [(12, "b", "f", 900.0, 4), (13, "b", "f", None, 4)]
    sales = []
    for _ in range(900):
        product, day = int(rng.integers(14)), int(rng.integers(70))
        price = round(float(rng.uniform(1, 5)), 2)
        date = str(np.datetime64("2024-01-03") + day)
        sales.append((product, price, float(rng.integers(1, 40)) - 2 * price, date))
    sales += [(1, 400.0, 5.0, "2024-01-09"), (1, -1.0, 5.0, "2024-01-09"), (2, None, 5.0, "2024-01-09"), (2, 2.0, 5.0, "09.01.2024"), (None, 2.0, 5.0, "2024-01-09")]
    found = substitution_effect(spark.createDataFrame(sales, SALES), spark.createDataFrame(products, PRODUCTS)).first()
    frames = pd.DataFrame(sales, columns=["product_id", "price", "units", "date"]), pd.DataFrame(products, columns=["product_id", "brand", "flavour", "volume_g", "packsize"])
    assert list(found) == pytest.approx(_dense(_panel(*frames)), rel=1e-7)


def test_substitution_on_stored_sales(spark, odd_dir):
    found = analysis.substitution_effect(spark, odd_dir).first()
    panel = _panel(*(pd.read_parquet(f"{odd_dir}/{name}.parquet") for name in ("sales_history", "products")))
    assert list(found) == pytest.approx(_dense(panel), rel=1e-6)


def test_slopes_left_open_are_null(spark):
    products = spark.createDataFrame([(i, "b", "f", 100.0, 1) for i in (1, 2)], PRODUCTS)
    # with two products of one pack, the week effect and the own price give the rival's price
    sales = [(i, 1.0 + i * week % 5, 3.0 * week, f"2024-01-{7 * week + 1:02d}") for i in (1, 2) for week in range(4)]
    assert list(substitution_effect(spark.createDataFrame(sales, SALES), products).first()) == [None] * 4 + [8, 2]
    assert list(substitution_effect(spark.createDataFrame([], SALES), products).first()) == [None] * 4 + [0, 0]


def test_running_total_over_many_ranges(spark):
    rows = spark.range(5000).selectExpr("id", "cast(id % 7 as decimal(28,2)) as amount").repartition(9)
    found = with_running_total(rows, [rows["amount"].desc(), rows["id"].asc()], "amount").toPandas().sort_values("position")
    expected = sorted(range(5000), key=lambda i: (-(i % 7), i))
    assert found["id"].tolist() == expected and found["position"].tolist() == list(range(1, 5001))
    assert [int(x) for x in found["upto"]] == np.cumsum([i % 7 for i in expected]).tolist()
    assert {int(x) for x in found["all"]} == {sum(i % 7 for i in range(5000))}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_rollout_plan_orders_all_gains(spark, request, which):
    folder = request.getfixturevalue(which)
    plan = analysis.price_rollout_plan(spark, folder).toPandas().sort_values("position")
    recs = analysis._trimmed_recommendations(spark, folder).toPandas().dropna(subset=["optimal_price"])
    now = recs["pmed"].clip(lower=0) * (recs["base_units"] + recs["price_slope"] * recs["pmed"]).clip(lower=0)
    recs["gain"] = (recs["n_kept"] * (recs["pred_revenue"] - now)).round(2)
    expected = recs[recs["gain"] > 0].sort_values(["gain", "product_id"], ascending=[False, True])
    assert len(plan) and plan["product_id"].tolist() == expected["product_id"].tolist()
    assert plan["position"].tolist() == list(range(1, len(plan) + 1))
    assert plan["cum_share"].tolist() == pytest.approx((100 * expected["gain"].cumsum() / expected["gain"].sum()).tolist())
    assert plan["cum_share"].iloc[-1] == 100
