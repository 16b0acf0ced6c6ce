"""Structured Streaming jobs over a folder of arriving sales files.

* ``incremental_sales_load`` appends each enriched micro-batch to the fact table through
  the Parquet file sink, whose commit log makes every batch land exactly once.
* The running statistics keep their aggregation state in Spark's state store and emit the
  complete (small) result after every batch; ``foreachBatch`` writes it under
  ``epoch=<batch id>``, so a replayed batch rewrites the same folder and readers take the
  newest epoch.

The product table is a static DataFrame joined to every micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curdle.functions.cleaning import nan_to_null
from curdle.operators.fact import enrich_sales
from curdle.operators.model import cell_moments, merge_moments, solve
from curdle.sources.tables import SALES_SCHEMA


def sales_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales files in a folder as a stream; new files are picked up as they appear."""
    reader = spark.readStream.schema(SALES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_stream(writer, until_done: bool) -> StreamingQuery:
    """Start a stream, and wait for all files that are there if ``until_done``."""
    if until_done:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def incremental_sales_load(
    stream: DataFrame, products: DataFrame, fact_path: str, checkpoint: str, until_done: bool = True
) -> StreamingQuery:
    """Append every arriving sales row, enriched as in the batch fact, to the fact table."""
    enriched = enrich_sales(stream, products)
    writer = (
        enriched.writeStream.format("parquet")
        .option("path", fact_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return run_stream(writer, until_done)


def _epoch_writer(out: str, transform=None):
    def write(batch: DataFrame, epoch: int) -> None:
        result = transform(batch) if transform else batch
        result.write.mode("overwrite").parquet(os.path.join(out, f"epoch={epoch:012d}"))

    return write


def latest(spark: SparkSession, out: str) -> DataFrame:
    """The newest complete result written by a running-statistics job."""
    frame = spark.read.parquet(out)
    newest = frame.agg(F.max("epoch")).first()[0]
    return frame.where(F.col("epoch") == newest).drop("epoch")


def _complete(aggregated: DataFrame, out: str, checkpoint: str, until_done: bool, transform=None) -> StreamingQuery:
    writer = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_epoch_writer(out, transform))
    )
    return run_stream(writer, until_done)


def streaming_brand_stats(
    stream: DataFrame, products: DataFrame, out: str, checkpoint: str, until_done: bool = True
) -> StreamingQuery:
    """Per-brand unit statistics kept current; rounding is applied when each result is written."""
    fact = enrich_sales(stream, products)
    state = fact.where(F.col("brand").isNotNull()).groupBy("brand").agg(
        F.avg("units").alias("mean_units"),
        F.stddev_samp("units").alias("std_units"),
        F.min("units").alias("min_units"),
        F.max("units").alias("max_units"),
        F.count("units").alias("n_units"),
    )

    def publish(batch: DataFrame) -> DataFrame:
        from curdle.functions.cleaning import round_half_even

        return batch.select(
            "brand",
            *[round_half_even(c, 1).alias(c) for c in ("mean_units", "std_units", "min_units", "max_units")],
            F.col("n_units").cast("bigint"),
        )

    return _complete(state, out, checkpoint, until_done, publish)


def streaming_revenue_total(
    stream: DataFrame, products: DataFrame, out: str, checkpoint: str, until_done: bool = True
) -> StreamingQuery:
    """Row count and observed revenue over everything that has arrived."""
    fact = enrich_sales(stream, products)
    state = fact.agg(
        F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")
    )
    return _complete(state, out, checkpoint, until_done)


def streaming_price_bounds(stream: DataFrame, out: str, checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Exact min, median and max price per product over everything that has arrived.

    The state is one count per (product, price), so the hot product's rows never sit in
    one place; each published result derives the bounds from those weighted prices.
    """
    priced = stream.where(F.col("product_id").isNotNull()).select("product_id", nan_to_null("price").alias("price"))
    state = priced.groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame) -> DataFrame:
        return batch.groupBy("product_id").agg(
            F.min("price").alias("pmin"),
            F.percentile(F.col("price"), F.lit(0.5), F.col("n")).alias("pmed"),
            F.max("price").alias("pmax"),
        )

    return _complete(state, out, checkpoint, until_done, publish)


def streaming_demand_fit(
    stream: DataFrame, products: DataFrame, out: str, checkpoint: str, until_done: bool = True
) -> StreamingQuery:
    """The pooled demand model refreshed after every batch from running cell moments.

    The state holds one row of moments per (brand, flavour) cell, so old rows are never
    reread; a level first seen in a late batch simply adds a cell. Each published result
    is the model's terms plus a row ('r2', R^2).
    """
    state = cell_moments(enrich_sales(stream, products))
    spark = stream.sparkSession

    def publish(batch: DataFrame) -> DataFrame:
        model = solve(merge_moments(batch.collect()))
        rows = model.terms() + [("r2", model.r2)]
        return spark.createDataFrame(rows, "term string, estimate double")

    return _complete(state, out, checkpoint, until_done, publish)
