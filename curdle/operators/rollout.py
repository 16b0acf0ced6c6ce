"""Which recommended prices to introduce first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curdle.functions.cleaning import round_half_even
from curdle.storage import with_checkpoint_dir


def with_running_total(rows: DataFrame, order: list[Column], amount: str) -> DataFrame:
    """Add each row's ``position`` in a total order, the sum ``upto`` it and the sum of ``all`` rows.

    Rows are dealt out by ranges of the order, numbered and summed within each range, and moved on by
    the totals of the ranges before, so no task sees all rows. The ranges are written first: if an
    executor is lost, they must not be drawn anew.
    """
    with_checkpoint_dir(rows.sparkSession)
    ranged = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    ranges = ranged.groupBy("_range").agg(F.count("*").alias("n"), F.sum(amount).alias("total")).select(
        "_range",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("_before"),
        F.sum("total").over(every).alias("all"),
    )
    within = Window.partitionBy("_range").orderBy(*order)
    upto = F.sum(amount).over(within.rowsBetween(Window.unboundedPreceding, 0))
    return ranged.join(ranges, "_range").select(
        *rows.columns,
        (F.col("_n_before") + F.row_number().over(within)).alias("position"),
        (F.col("_before") + upto).alias("upto"),
        "all",
    )


def rollout_plan(recommended: DataFrame) -> DataFrame:
    """Price changes by predicted gain over the product's median price, with the share reached so far.

    ``recommended`` holds unrounded recommendations with ``pmed`` and ``n_kept``, the number of sales
    that a gain counts for. Changes that gain less than a cent are left out. Gains are summed as
    decimals, so shares don't depend on how rows are spread, and the last is exactly 100.
    """
    now = F.greatest(F.lit(0.0), F.col("pmed")) * F.greatest(
        F.lit(0.0), F.col("base_units") + F.col("price_slope") * F.col("pmed")
    )
    gain = round_half_even(F.col("n_kept") * (F.col("pred_revenue") - now), 2)
    gains = (
        recommended.where(F.col("optimal_price").isNotNull())
        .select(
            "product_id", F.col("pmed").alias("current_price"), F.col("optimal_price").alias("new_price"),
            F.col("n_kept").alias("n_sales"), gain.alias("gain"), gain.cast("decimal(28,2)").alias("cents"),
        )
        .where("gain > 0")
    )
    ranked = with_running_total(gains, [F.col("gain").desc(), F.col("product_id").asc()], "cents")
    share = 100 * F.col("upto").cast("double") / F.col("all").cast("double")
    return ranked.select(
        "position", "product_id", "current_price", "new_price", "n_sales", "gain", share.alias("cum_share")
    )
