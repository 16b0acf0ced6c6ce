"""Yearly revenue change by cause, on rows the test makes up and on the stored tables."""

import pytest

from curdle.operators.grouping import revenue_change_drivers
from curdle.plans import analysis

SALES = "product_id long, price double, units long, date string"
PRODUCTS = "product_id long, brand string, flavour string, volume_g double, packsize long"


def test_effects_of_price_volume_and_the_rest(spark):
    sales = [
        (1, 2.0, 10, "2021-05-01"), (1, 3.0, 12, "2022-05-01"),  # sold in both years
        (2, 1.0, 5, "2021-05-01"), (3, 1.0, 7, "2022-05-01"),  # dropped, new
        (None, 1.0, 1, "2021-05-01"), (None, 1.0, 4, "2022-05-01"),
        (1, None, 9, "2022-05-01"), (1, 9.0, 9, "soon"), (1, 1.0, 1, "2024-05-01"),
    ]
    products = [(i, "Acme", None, None, None) for i in (1, 2, 3)]
    found = revenue_change_drivers(spark.createDataFrame(sales, SALES), spark.createDataFrame(products, PRODUCTS))
    rows = {(r.year, r.brand): tuple(r)[2:] for r in found.collect()}
    assert rows == {(2022, "Acme"): (25.0, 43.0, 12.0, 4.0, 2.0), (2022, None): (1.0, 4.0, 0.0, 0.0, 3.0)}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_effects_add_up_to_the_change(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = analysis.revenue_change_drivers(spark, folder).collect()
    assert rows
    for r in rows:
        change = r.revenue_after - r.revenue_before
        assert r.price_effect + r.volume_effect + r.other_effect == pytest.approx(change, rel=1e-9, abs=1e-6)
