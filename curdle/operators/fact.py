"""The enriched fact table: sales joined to products, cleaned, with revenue.

This is the input of profiling, modelling, pricing and the what-if jobs. The join is a
left outer equi-join on product_id, so a sale with a null or unknown product keeps null
attributes and still counts (and still trains the model, with attributes read as 0).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curdle.functions.cleaning import nan_to_null, parse_sale_date

FACT_COLUMNS = (
    "product_id", "price", "units", "date", "brand", "flavour", "volume_g", "packsize", "revenue",
)
ATTRIBUTES = ("brand", "flavour", "volume_g", "packsize")
# Columns that fix the arrival order of a sales row; kept only on request.
ARRIVAL_ORDER = ("loaded_at", "source_file", "_c0")


def clean_products(products: DataFrame) -> DataFrame:
    """product_id and the model attributes; a NaN volume becomes null, text stays as stored."""
    return products.select(
        "product_id", "brand", "flavour",
        nan_to_null("volume_g").alias("volume_g"),
        "packsize",
    )


def clean_sales(sales: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Sales with NaN price as null and the date text parsed by the sale-date rule."""
    extra = [F.col(c) for c in ARRIVAL_ORDER] if keep_arrival else []
    return sales.select(
        "product_id",
        nan_to_null("price").alias("price"),
        F.col("units").cast("double").alias("units"),
        parse_sale_date("date").alias("date"),
        *extra,
    )


def enrich_sales(sales: DataFrame, products: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Left-join cleaned sales to cleaned products and derive revenue = price * units.

    The product side is a dimension. Spark broadcasts it when its measured size is under
    spark.sql.autoBroadcastJoinThreshold and otherwise shuffles both sides; adaptive
    execution then splits the partition of a hot product (one product may carry a large
    share of all sales) across several tasks.
    """
    s = clean_sales(sales, keep_arrival)
    p = clean_products(products)
    joined = s.join(p, on="product_id", how="left")
    extra = list(ARRIVAL_ORDER) if keep_arrival else []
    return joined.select(
        "product_id", "price", "units", "date", "brand", "flavour", "volume_g", "packsize",
        (F.col("price") * F.col("units")).alias("revenue"),
        *extra,
    )


# The fact table in DuckDB SQL over views named sales_history and products: a reference
# statement of the same rules, used by tests to check the Spark jobs.
FACT_SQL = """
WITH fact AS (
  SELECT s.product_id,
         CASE WHEN NOT isnan(s.price) THEN s.price END AS price,
         CAST(s.units AS DOUBLE) AS units,
         CASE WHEN regexp_full_match(s.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN TRY_CAST(s.date AS TIMESTAMP) END AS date,
         p.brand, p.flavour,
         CASE WHEN NOT isnan(p.volume_g) THEN p.volume_g END AS volume_g,
         p.packsize,
         (CASE WHEN NOT isnan(s.price) THEN s.price END) * s.units AS revenue,
         s.loaded_at, s.source_file, s._c0
  FROM sales_history s LEFT JOIN products p ON s.product_id = p.product_id
)
"""
