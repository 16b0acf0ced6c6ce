"""Feature encoding, many levels, estimated medians and strict parsing, on rows the tests make up."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from curdle.operators.features import encode, layout, one_hot
from curdle.operators.iterative import fit_iterative
from curdle.operators.model import ModelInputError, fit_demand
from curdle.operators.pricing import approx_price_bounds
from curdle.plans import analysis

FACT = "product_id long, price double, units double, brand string, flavour string, volume_g double, packsize long"


def test_encoding_matches_a_dense_one(spark):
    rows = [
        (1, 1.5, 3.0, "Acme", "Mango", 100.0, 4),
        (2, None, 1.0, "acme", None, float("nan"), None),
        (3, 2.0, 2.0, None, "mango", 150.0, 6),
    ]
    fact = spark.createDataFrame(rows, FACT)
    names = {r.indicator: r.position for r in one_hot(fact).collect()}
    assert names == {"brand_Acme": 0, "brand_acme": 1, "flavor_Mango": 2, "flavor_mango": 3}
    new = spark.createDataFrame([(4, 1.0, 0.0, "Unseen", "Mango", 90.0, 1)], FACT)
    dense = {}
    for row in encode(fact.unionByName(new), layout(fact), keep=("product_id",)).collect():
        dense[row.product_id] = np.zeros(7)
        dense[row.product_id][row.indices] = row["values"]
    assert dense[1].tolist() == [1.5, 100, 4, 1, 0, 1, 0]
    assert dense[2].tolist() == [0, 0, 0, 0, 1, 0, 0]
    assert dense[3].tolist() == [2, 150, 6, 0, 0, 0, 1]
    assert dense[4].tolist() == [1, 90, 1, 0, 0, 1, 0]


def test_design_tables_can_be_written(spark, sf001, tmp_path):
    for job in (analysis.design_matrix, analysis.align_design):
        job(spark, sf001).write.parquet(str(tmp_path / job.__name__))


def test_fit_takes_ten_thousand_brands(spark):
    ids = spark.range(40_000).select(
        F.col("id").alias("product_id"), (1 + F.col("id") % 7 / 4).alias("price"),
        F.concat(F.lit("brand "), F.col("id") % 10_000).alias("brand"),
        F.concat(F.lit("flavour "), F.col("id") % 11).alias("flavour"),
        (100 + F.col("id") % 3).cast("double").alias("volume_g"), (F.col("id") % 5).alias("packsize"),
    )
    fact = ids.withColumn("units", 50 - 3 * F.col("price") + F.col("product_id") % 10_000 / 1000)
    model = fit_demand(fact)
    assert dict(model.numeric)["price"] == pytest.approx(-3, abs=1e-8) and model.r2 == pytest.approx(1)
    assert len(model.levels) == 10_011


def test_null_targets_stop_the_iterative_fit(spark):
    with pytest.raises(ModelInputError):
        fit_iterative(spark.createDataFrame([(1, 1.0, None, "a", "b", 1.0, 1)], FACT))


def test_estimated_median_stays_between_its_neighbours(spark):
    rng = np.random.default_rng(3)
    prices = {n: rng.uniform(1, 9, n).tolist() for n in range(1, 51)}
    sales = spark.createDataFrame([(n, p) for n, of in prices.items() for p in of], "product_id long, price double")
    for row in approx_price_bounds(sales).collect():
        low, high = np.quantile(prices[row.product_id], [0.49, 0.51])
        assert low - 1e-12 <= row.pmed <= high + 1e-12
