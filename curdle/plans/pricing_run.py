"""The end-to-end analysis: build the fact, fit, price, value the scenarios, write all.

Each stage writes its table under one run folder and later stages read it back, so a
lost executor costs only the stage it was in, and lineage never reaches back to the raw
CSV-derived tables. The returned row summarises the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curdle.operators import pricing, scenarios
from curdle.operators.fact import enrich_sales
from curdle.operators.model import NUMERIC, collect_moments, solve
from curdle.sources.tables import read_products, read_sales
from curdle.storage import run_dir

SUMMARY_SCHEMA = (
    "n_sales bigint, n_products bigint, r2_full double, r2_base double, price_slope double, "
    "observed_revenue double, promo_revenue double, n_delisted bigint, delist_revenue double, n_priced bigint"
)


def pricing_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the whole analysis over a folder of tables and return one summary row.

    Writes, under ``out`` (a new run folder by default): fact/, coefficients/,
    recommendations/ and scenarios/. Fails with a clear error on an empty fact or null
    units, before anything but the fact is written.
    """
    base = out or run_dir(spark, "pricing_run")
    sales, products = read_sales(spark, folder), read_products(spark, folder)

    enrich_sales(sales, products).write.mode("errorifexists").parquet(f"{base}/fact")
    fact = spark.read.parquet(f"{base}/fact")

    moments = collect_moments(fact)
    full, baseline = solve(moments), solve(moments, [name for name in NUMERIC if name != "price"])
    full.terms_frame(spark).write.mode("errorifexists").parquet(f"{base}/coefficients")

    recs = pricing.round_prices(pricing.recommendations(products, sales, full))
    recs.write.mode("errorifexists").parquet(f"{base}/recommendations")
    n_priced = spark.read.parquet(f"{base}/recommendations").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("price_rule") != "no_price").alias("priced")
    ).first()

    scenarios.compare_scenarios(fact, full, moments=moments).write.mode("errorifexists").parquet(f"{base}/scenarios")
    value = {r["scenario"]: r["revenue"] for r in spark.read.parquet(f"{base}/scenarios").collect()}
    n_delisted = scenarios.delist_revenue(fact).first()["n_delisted"]

    row = (
        full.n_rows, int(n_priced["n"]), full.r2, baseline.r2, full.price_slope,
        value["base"], value["promo_10pct"], int(n_delisted), value["delist_weak_brands"], int(n_priced["priced"]),
    )
    return spark.createDataFrame([row], SUMMARY_SCHEMA)
