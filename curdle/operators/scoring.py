"""Prediction with the demand model held as a table of level effects.

A model may have tens of thousands of brands and flavours. Their effects are rows that are joined to
what is scored, so neither a query's plan nor its generated code grows with them; the intercept and
the few numeric slopes are plain numbers. A model can be written once and read by later jobs.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curdle.functions.cleaning import nan_to_null
from curdle.operators.model import FACTORS, DemandModel

_SCHEMA = "part string, name string, estimate double"


@dataclasses.dataclass(frozen=True)
class ModelTable:
    """Intercept, numeric slopes, and the effects as rows of ``factor, level, effect``."""

    intercept: float
    slopes: dict[str, float]
    effects: DataFrame


def _rows(spark: SparkSession, model: DemandModel) -> DataFrame:
    rows = [("intercept", "intercept", model.intercept)]
    rows += [("numeric", name, slope) for name, slope in model.numeric]
    rows += list(model.levels)
    return spark.createDataFrame(rows, _SCHEMA)


def _from_rows(rows: DataFrame) -> ModelTable:
    few = rows.where(F.col("part").isin("intercept", "numeric")).collect()  # at most one a numeric feature
    effects = rows.where(~F.col("part").isin("intercept", "numeric"))
    return ModelTable(
        next(row.estimate for row in few if row.part == "intercept"),
        {row.name: row.estimate for row in few if row.part == "numeric"},
        effects.select(F.col("part").alias("factor"), F.col("name").alias("level"), F.col("estimate").alias("effect")),
    )


def save_model(spark: SparkSession, model: DemandModel, path: str) -> None:
    """Write a fitted model as a Parquet table."""
    _rows(spark, model).write.mode("errorifexists").parquet(path)


def load_model(spark: SparkSession, path: str) -> ModelTable:
    """Read a model that ``save_model`` wrote."""
    return _from_rows(spark.read.schema(_SCHEMA).parquet(path))


def as_table(spark: SparkSession, model: DemandModel) -> ModelTable:
    """A fitted model in the form that ``predicted`` takes, without writing it."""
    effects = spark.createDataFrame(list(model.levels), "factor string, level string, effect double")
    return ModelTable(model.intercept, dict(model.numeric), effects)


def predicted(rows: DataFrame, model: ModelTable, name: str = "pred_units", price: Column | None = None) -> DataFrame:
    """Add the model's prediction for each row from its attributes and, if given, a price.

    A column that is absent, null or NaN counts as 0, and a null or unseen level adds nothing. The
    prediction can be negative.
    """
    inputs = {c: F.col(c) for c in model.slopes if c != "price" and c in rows.columns}
    if price is not None:
        inputs["price"] = price
    total = F.lit(model.intercept)
    for column, value in inputs.items():
        if column in model.slopes:
            total = total + F.lit(model.slopes[column]) * F.coalesce(nan_to_null(value.cast("double")), F.lit(0.0))
    out = rows
    for factor, _ in FACTORS:
        if factor in rows.columns:
            known = model.effects.where(F.col("factor") == factor)
            out = out.join(known.select(F.col("level").alias(factor), F.col("effect").alias(f"_{factor}_effect")), factor, "left")
            total = total + F.coalesce(f"_{factor}_effect", F.lit(0.0))
    return out.select(*[F.col(c) for c in rows.columns if c != name], total.alias(name))


def slope_confidence(sales: DataFrame, products: DataFrame, moments, z: float = 1.96) -> DataFrame:
    """The price slope with its standard error, clustered by product, and confidence limits; one row.

    By partialling out, the slope's error is that of a regression of what the model leaves
    unexplained on what the other features leave unexplained of price. All other features belong to
    the product, so within a product both follow from its number of sales and the means, variance
    and covariance of price and units: sales are summed by product before they meet any attribute.
    Sales without a product form one group. The limits are null where the other features explain
    price fully.
    """
    from curdle.operators.fact import clean_products
    from curdle.operators.model import solve

    spark = sales.sparkSession
    full, of_price = solve(moments), solve(moments, ("volume_g", "packsize"), target="price")
    price, units = F.coalesce(nan_to_null("price"), F.lit(0.0)), F.col("units").cast("double")
    sums = sales.select("product_id", price.alias("p"), units.alias("u")).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("p").alias("p"), F.avg("u").alias("u"),
        F.var_pop("p").alias("p_var"), F.covar_pop("p", "u").alias("pu_cov"),
    )
    rows = sums.join(clean_products(products), "product_id", "left")
    rows = predicted(rows, as_table(spark, full), "base_units")
    rows = predicted(rows, as_table(spark, of_price), "usual_price")
    slope = F.lit(full.price_slope)
    apart, left = F.col("p") - F.col("usual_price"), F.col("u") - F.col("base_units") - slope * F.col("p")
    grouped = rows.select(
        (F.col("n") * (F.col("pu_cov") - slope * F.col("p_var") + apart * left)).alias("score"),
        (F.col("n") * (F.col("p_var") + apart * apart)).alias("spread"),
    ).agg(F.sum(F.col("score") * F.col("score")).alias("scores"), F.sum("spread").alias("spread"), F.count("*").alias("n_groups"))
    # Rounding leaves a trace of the prices' own spread where nothing of it is unexplained.
    solid = F.col("spread") > 1e-10 * (float(moments.scatter[0, 0]) + moments.n * float(moments.mean[0]) ** 2)
    error = F.when(solid, F.sqrt("scores") / F.col("spread"))
    return grouped.select(
        slope.alias("price_slope"), error.alias("std_error"),
        (slope - z * error).alias("ci_low"), (slope + z * error).alias("ci_high"), "n_groups",
    )
