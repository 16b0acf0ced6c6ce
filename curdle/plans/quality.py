"""Quality jobs over the raw sales feed and the product master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curdle.operators import quality
from curdle.sources.tables import read_products, read_sales
from curdle.storage import run_dir


def date_parse_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.date_parse_check(read_sales(spark, folder))


def sales_quality_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the issue counts and the quarantined rows; return the counts from storage."""
    sales, products = read_sales(spark, folder), read_products(spark, folder)
    base = out or run_dir(spark, "sales_quality")
    quality.quarantine_rows(sales, products).write.mode("errorifexists").parquet(f"{base}/quarantine")
    quality.sales_quality_report(sales, products).write.mode("errorifexists").parquet(f"{base}/report")
    return spark.read.parquet(f"{base}/report")


def orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_sales(read_sales(spark, folder), read_products(spark, folder))


def unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unsold_products(read_sales(spark, folder), read_products(spark, folder))


def repeated_sales_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_sales_rows(read_sales(spark, folder))


def deduplicate_sales(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write sales history without re-delivered copies and return it from storage."""
    path = out or run_dir(spark, "sales_deduplicated")
    quality.deduplicate_sales(read_sales(spark, folder)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def brand_text_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.brand_text_variants(read_products(spark, folder))


# -- reference SQL (DuckDB, over views products and sales_history) -------------------------

_DATE_RULE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
    "THEN TRY_CAST({c} AS TIMESTAMP) END"
)

DATE_PARSE_CHECK_SQL = f"""
SELECT date AS date_text, {_DATE_RULE.format(c='date')} AS parsed, count(*) AS n_rows
FROM sales_history WHERE date IS NOT NULL GROUP BY date
"""

ORPHAN_SALES_SQL = """
SELECT s.product_id, count(*) AS n_rows, sum(s.units) AS units,
       coalesce(sum(CASE WHEN NOT isnan(s.price) THEN s.price * s.units END), 0.0) AS revenue
FROM sales_history s
WHERE s.product_id IS NULL OR s.product_id NOT IN (SELECT product_id FROM products)
GROUP BY s.product_id
"""

UNSOLD_PRODUCTS_SQL = """
SELECT p.product_id, p.brand, p.flavour,
       (SELECT count(*) FROM sales_history s WHERE s.product_id = p.product_id) AS n_rows
FROM products p
WHERE NOT EXISTS (SELECT 1 FROM sales_history s
                  WHERE s.product_id = p.product_id AND s.price IS NOT NULL AND NOT isnan(s.price))
"""

REPEATED_SALES_ROWS_SQL = """
SELECT source_file, _c0, count(*) AS copies
FROM sales_history
GROUP BY product_id, price, units, date, loaded_at, source_file, _c0
HAVING count(*) >= 2
"""

DEDUPLICATE_SALES_SQL = """
SELECT DISTINCT ON (source_file, _c0) product_id, price, units, date, loaded_at, source_file, _c0
FROM sales_history
"""

SALES_QUALITY_REPORT_SQL = f"""
WITH f AS (
  SELECT s.*, s.product_id IS NOT NULL AND s.product_id NOT IN (SELECT product_id FROM products) AS unknown
  FROM sales_history s
), rep AS (
  SELECT coalesce(sum(c - 1), 0) AS n FROM (
    SELECT count(*) AS c FROM sales_history
    GROUP BY product_id, price, units, date, loaded_at, source_file, _c0) t
)
SELECT 'null_product_id' AS issue, count(*) FILTER (WHERE product_id IS NULL) AS n_rows FROM f
UNION ALL SELECT 'unknown_product_id', count(*) FILTER (WHERE unknown) FROM f
UNION ALL SELECT 'null_price', count(*) FILTER (WHERE price IS NULL OR isnan(price)) FROM f
UNION ALL SELECT 'nonpositive_price', count(*) FILTER (WHERE NOT isnan(price) AND price <= 0) FROM f
UNION ALL SELECT 'negative_units', count(*) FILTER (WHERE units < 0) FROM f
UNION ALL SELECT 'unparsed_date', count(*) FILTER (WHERE {_DATE_RULE.format(c='date')} IS NULL) FROM f
UNION ALL SELECT 'repeated_row', CAST(n AS BIGINT) FROM rep
"""
