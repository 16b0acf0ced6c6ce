"""Trimmed guardrails, prices without a product table, price list changes and past price cuts."""

from statistics import mean, median, median_low
from types import SimpleNamespace

import pandas as pd
import pytest

from curdle.operators.pricing import past_price_cuts, price_changes, trimmed_price_bounds
from curdle.plans import analysis

SALES = "product_id long, price double, units long"


def test_one_typing_error_does_not_move_the_guardrails(spark):
    prices = {1: [2.0, 2.0, 3.0, 4.0, 250.0], 2: [-1.0, 0.0], 3: [1.0, 10.0], 4: [1.0, 10.1, None, float("nan")]}
    rows = [(product, price, 1) for product, of_product in prices.items() for price in of_product]
    found = {r.product_id: tuple(r)[1:] for r in trimmed_price_bounds(spark.createDataFrame(rows, SALES)).collect()}
    assert found == {1: (2.0, 2.5, 4.0, 1, 4), 2: (None, None, None, 2, 0), 3: (1.0, 5.5, 10.0, 0, 2), 4: (1.0, 1.0, 1.0, 1, 1)}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_trimmed_prices_match_the_untrimmed_where_nothing_is_ignored(spark, request, which):
    folder = request.getfixturevalue(which)
    plain = analysis.optimal_prices(spark, folder).toPandas().set_index("product_id").sort_index()
    trimmed = analysis.optimal_prices_trimmed_bounds(spark, folder).toPandas().set_index("product_id").sort_index()
    assert plain.index.equals(trimmed.index)
    sales = pd.read_parquet(f"{folder}/sales_history.parquet").dropna(subset=["product_id", "price"])
    ignored = {}
    for product, prices in sales.groupby("product_id")["price"]:
        positive = [p for p in prices if p > 0]
        ignored[product] = len(prices) - sum(p <= 10 * median_low(positive) for p in positive)
    assert trimmed["n_ignored"].to_dict() == {product: ignored.get(product, 0) for product in trimmed.index}
    same = trimmed["n_ignored"] == 0
    pd.testing.assert_frame_equal(plain[same], trimmed[same].drop(columns="n_ignored"))


def test_prices_without_a_product_table_agree_with_those_from_it(spark, odd_dir):
    known = analysis.optimal_prices(spark, odd_dir).toPandas().set_index("product_id")
    found = analysis.optimal_prices_without_product_table(spark, odd_dir).toPandas().set_index("product_id")
    sold = pd.read_parquet(f"{odd_dir}/sales_history.parquet")["product_id"].dropna().unique()
    assert set(found.index) == set(sold)
    both = found.index.intersection(known.index)
    pd.testing.assert_frame_equal(found.loc[both], known.loc[both])


def test_price_changes(spark):
    schema = "product_id long, optimal_price double, price_rule string"
    old = spark.createDataFrame([(1, 2.0, "upper"), (2, None, "no_price"), (3, 0.0, "lower"), (4, 1.0, "upper"), (5, None, "no_price")], schema)
    new = spark.createDataFrame([(1, 3.0, "upper"), (2, 1.0, "lower"), (3, 1.0, "lower"), (4, 1.0, "lower"), (5, None, "no_price")], schema)
    changed = {r.product_id: (r.old_price, r.new_price, r.change_pct) for r in price_changes(old, old, new).collect()}
    assert changed == {1: (2.0, 3.0, 50.0), 2: (None, 1.0, None), 3: (0.0, 1.0, None)}
    first = {r.product_id: (r.old_price, r.old_rule) for r in price_changes(old, None, new).collect()}
    assert first == {product: (None, "no_price") for product in (1, 2, 3, 4)}


def test_price_list_changes_compares_with_earlier_sales(spark, sf001):
    assert analysis.price_list_changes(spark, sf001, "2999-01-01 00:00:00").count() == 0
    never = analysis.price_list_changes(spark, sf001, "1999-01-01 00:00:00").toPandas()
    assert len(never) and never["old_price"].isna().all() and set(never["old_rule"]) == {"no_price"}


def test_past_price_cuts_match_brute_force(spark, sf001):
    sales = spark.read.parquet(f"{sf001}/sales_history.parquet")
    found = {r.product_id: tuple(r)[1:] for r in past_price_cuts(sales, SimpleNamespace(price_slope=-2.0)).collect()}
    expected = {}
    rows = pd.read_parquet(f"{sf001}/sales_history.parquet").dropna(subset=["product_id", "price"])
    for product, of_product in rows.groupby("product_id"):
        pairs = list(zip(of_product["price"], of_product["units"]))
        middle = median(price for price, _ in pairs)
        cut = [(p, u) for p, u in pairs if 1e-9 < p <= 0.9 * middle + 1e-9]
        regular = [(p, u) for p, u in pairs if 0.9 * middle + 1e-9 < p <= 1.1 * middle + 1e-9]
        if middle > 0 and cut and regular:
            units = [mean(float(u) for _, u in kind) for kind in (regular, cut)]
            revenue = [mean(p * u for p, u in kind) for kind in (regular, cut)]
            change = -2.0 * (mean(p for p, _ in cut) - mean(p for p, _ in regular))
            expected[product] = (len(regular), len(cut), *units, *revenue, change)
    assert expected and found.keys() == expected.keys()
    for product, values in expected.items():
        assert found[product] == pytest.approx(values, rel=1e-9, abs=1e-9)
