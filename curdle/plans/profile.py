"""Profiling jobs over the fact table (the nine columns of the enriched sales)."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curdle.operators import profiling, star_profile
from curdle.operators.fact import ARRIVAL_ORDER, FACT_COLUMNS, enrich_sales
from curdle.operators.fact import FACT_SQL as _FACT_SQL
from curdle.sources.tables import read_products, read_sales


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Shape of the fact table, which has a row for each sale: products are unique."""
    return profiling.table_shape(read_sales(spark, folder), len(FACT_COLUMNS))


def _star(spark: SparkSession, folder: str) -> star_profile.Star:
    return star_profile.star(read_sales(spark, folder), read_products(spark, folder))


def column_info(spark: SparkSession, folder: str) -> DataFrame:
    """Position, type and non-null count of each fact column."""
    fact = _star(spark, folder)
    columns = spark.createDataFrame(star_profile.in_fact_order(fact), "position int, column_name string, data_type string")
    nulls = star_profile.of_both(fact, profiling.null_counts)
    n_rows = fact.products.agg(F.coalesce(F.sum(star_profile.WEIGHT), F.lit(0))).first()[0]
    return columns.join(nulls, "column_name").select("position", "column_name", "data_type", (F.lit(n_rows) - F.col("n_null")).alias("n_non_null"))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return star_profile.of_both(_star(spark, folder), profiling.null_counts)


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return star_profile.of_both(_star(spark, folder), profiling.distinct_counts)


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return star_profile.of_both(_star(spark, folder), profiling.approx_distinct_counts)


def classify_columns(spark: SparkSession, folder: str) -> DataFrame:
    return star_profile.of_both(_star(spark, folder), profiling.classify_columns)


def role_counts(spark: SparkSession, folder: str) -> DataFrame:
    return star_profile.role_counts(_star(spark, folder))


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    return star_profile.of_both(_star(spark, folder), profiling.category_summary)


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    return star_profile.of_both(_star(spark, folder), profiling.numeric_summary)


def approx_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """numeric_summary with estimated quantiles of sales columns; those of products stay exact."""
    return star_profile.of_both(_star(spark, folder), profiling.numeric_summary, approximate=True)


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    return star_profile.of_both(_star(spark, folder), profiling.histogram)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    sales, products = read_sales(spark, folder), read_products(spark, folder)
    return star_profile.correlation_matrix(sales, products, star_profile.star(sales, products))


def _five_sales(spark: SparkSession, folder: str, last: bool) -> DataFrame:
    """The fact rows of the first or last five sales to arrive; only those are joined to products."""
    order = [F.col(c).desc() if last else F.col(c).asc() for c in ARRIVAL_ORDER]
    sales = read_sales(spark, folder).orderBy(*order).limit(5)
    return enrich_sales(sales, read_products(spark, folder), keep_arrival=True)


def head_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first five fact rows in arrival order (loaded_at, source_file, _c0)."""
    return profiling.head_rows(_five_sales(spark, folder, last=False), ARRIVAL_ORDER, 5, FACT_COLUMNS)


def tail_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The last five fact rows in arrival order, shown in forward order."""
    return profiling.tail_rows(_five_sales(spark, folder, last=True), ARRIVAL_ORDER, 5, FACT_COLUMNS)


def profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Overview of the fact table as (section, item, value) rows.

    Sections: shape (rows, columns), column (type, non-null and null counts), head and
    tail (the first and last five rows in arrival order, as JSON).
    """
    n = table_shape(spark, folder).first().n_rows
    rows = [("shape", "n_rows", str(n)), ("shape", "n_columns", str(len(FACT_COLUMNS)))]
    for column in column_info(spark, folder).orderBy("position").collect():
        info = {"type": column.data_type, "non_null": column.n_non_null, "null": n - column.n_non_null}
        rows.append(("column", column.column_name, json.dumps(info)))
    summary = spark.createDataFrame(rows, "section string, item string, value string")
    sample = [
        frame.select(
            F.lit(name).alias("section"),
            F.col("pos").cast("string").alias("item"),
            F.to_json(F.struct(*FACT_COLUMNS)).alias("value"),
        )
        for name, frame in (
            ("head", head_rows(spark, folder)),
            ("tail", tail_rows(spark, folder)),
        )
    ]
    return summary.unionByName(sample[0]).unionByName(sample[1])


# -- reference SQL (DuckDB, over views products and sales_history) -------------------------


TABLE_SHAPE_SQL = _FACT_SQL + "SELECT count(*) AS n_rows, 9 AS n_columns FROM fact"

NULL_COUNTS_SQL = _FACT_SQL + "UNPIVOT (SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in FACT_COLUMNS
) + " FROM fact) ON COLUMNS(*) INTO NAME column_name VALUE n_null"

DISTINCT_COUNTS_SQL = _FACT_SQL + "UNPIVOT (SELECT " + ", ".join(
    f"count(DISTINCT {c}) AS {c}" for c in FACT_COLUMNS
) + " FROM fact) ON COLUMNS(*) INTO NAME column_name VALUE n_distinct"

_ROWS = "product_id, price, units, date, brand, flavour, volume_g, packsize, revenue"

HEAD_ROWS_SQL = _FACT_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY loaded_at, source_file, _c0) AS INTEGER) AS pos, {_ROWS}
FROM (SELECT * FROM fact ORDER BY loaded_at, source_file, _c0 LIMIT 5) t
"""

TAIL_ROWS_SQL = _FACT_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY loaded_at, source_file, _c0) AS INTEGER) AS pos, {_ROWS}
FROM (SELECT * FROM fact ORDER BY loaded_at DESC, source_file DESC, _c0 DESC LIMIT 5) t
"""
