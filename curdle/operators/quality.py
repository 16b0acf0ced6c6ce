"""Checks of the raw sales feed and the product master before modelling.

Every check is an aggregation or a join over the raw tables; rows that fail a rule can be
written aside (quarantined) with the rule they broke.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curdle.functions.cleaning import parse_sale_date, usable
from curdle.functions.text import normal_form

ISSUES = (
    "null_product_id", "unknown_product_id", "null_price", "nonpositive_price",
    "negative_units", "unparsed_date", "repeated_row",
)

#: Sales rows compared in one task, about.
ROWS_PER_TASK = 500_000


def date_parse_check(sales: DataFrame) -> DataFrame:
    """Each distinct non-null date text, what it parses to and how many rows carry it."""
    return (
        sales.where(F.col("date").isNotNull())
        .groupBy(F.col("date").alias("date_text"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("date_text", parse_sale_date("date_text").alias("parsed"), "n_rows")
    )


def flag_issues(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales rows with one boolean per row-level rule (repeats are counted separately)."""
    known = products.select("product_id").distinct().withColumn("known", F.lit(True))
    return sales.join(known, "product_id", "left").select(
        *sales.columns,
        F.col("product_id").isNull().alias("null_product_id"),
        (F.col("product_id").isNotNull() & F.col("known").isNull()).alias("unknown_product_id"),
        (~usable("price")).alias("null_price"),
        (usable("price") & (F.col("price") <= 0)).alias("nonpositive_price"),
        (F.col("units") < 0).alias("negative_units"),
        parse_sale_date("date").isNull().alias("unparsed_date"),
    )


def repeated_copies(sales: DataFrame) -> DataFrame:
    """Groups of rows identical in every column (null and NaN equal) with two or more rows.

    Nearly all rows differ, so counting them before they are dealt out would only fill the memory of the
    tasks that read; equal rows are brought together first, in as many tasks as the rows need.
    """
    tasks = math.ceil(sales.count() / ROWS_PER_TASK) or 1
    return (
        sales.repartition(tasks, "source_file", "_c0")
        .groupBy(*sales.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def sales_quality_report(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Rows failing each rule; all seven rules always listed, a row may count under several."""
    flagged = flag_issues(sales, products)
    row_rules = ISSUES[:-1]
    counts = flagged.agg(*[F.count_if(F.col(r)).alias(r) for r in row_rules])
    extra = repeated_copies(sales).agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated_row"))
    stacked_rows = counts.select(
        F.expr("stack(6, " + ", ".join(f"'{r}', CAST({r} AS BIGINT)" for r in row_rules) + ") AS (issue, n_rows)")
    )
    return stacked_rows.unionByName(extra.select(F.lit("repeated_row").alias("issue"), F.col("repeated_row").cast("bigint").alias("n_rows")))


def quarantine_rows(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales rows with a null or unknown product or an unusable price, with their issues."""
    flagged = flag_issues(sales, products)
    rules = ("null_product_id", "unknown_product_id", "null_price")
    issues = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in rules]))
    return flagged.where(F.col(rules[0]) | F.col(rules[1]) | F.col(rules[2])).select(
        *sales.columns, F.array_join(issues, ",").alias("issue")
    )


def orphan_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales whose product is null or absent from the product table, per product_id."""
    ok = usable("price")
    per_product = sales.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("units").alias("units"),
        F.coalesce(F.sum(F.when(ok, F.col("price") * F.col("units"))), F.lit(0.0)).alias("revenue"),
    )
    return per_product.join(products.select("product_id"), "product_id", "left_anti")


def unsold_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Products with no sales row carrying a usable price, and how many rows they have."""
    per = (
        sales.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(usable("price")).alias("n_priced"))
    )
    return (
        products.select("product_id", "brand", "flavour")
        .join(per, "product_id", "left")
        .where(F.coalesce(F.col("n_priced"), F.lit(0)) == 0)
        .select("product_id", "brand", "flavour", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))
    )


def repeated_sales_rows(sales: DataFrame) -> DataFrame:
    return repeated_copies(sales).select("source_file", "_c0", F.col("copies").cast("bigint"))


def deduplicate_sales(sales: DataFrame) -> DataFrame:
    """One row per delivered line (source_file, _c0); copies are identical, any one is kept."""
    return sales.dropDuplicates(["source_file", "_c0"])


def brand_text_variants(products: DataFrame) -> DataFrame:
    """Stored brand and flavour texts that share a normal form with a different text.

    Texts are first counted per (attribute, text) so the normal form runs once per
    distinct text; the window then spans only the spellings of one normal form.
    """
    long = products.select(
        F.explode(
            F.array(
                F.struct(F.lit("brand").alias("attribute"), F.col("brand").alias("text")),
                F.struct(F.lit("flavour").alias("attribute"), F.col("flavour").alias("text")),
            )
        ).alias("a")
    ).select("a.attribute", "a.text").where(F.col("text").isNotNull())
    per_text = long.groupBy("attribute", "text").agg(F.count(F.lit(1)).alias("n_products"))
    normed = per_text.withColumn("normal", normal_form("text"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("attribute", "normal"))
    return (
        normed.withColumn("spellings", spellings)
        .where(F.col("spellings") >= 2)
        .select("attribute", "text", "normal", F.col("n_products").cast("bigint"))
    )
