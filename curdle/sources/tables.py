"""Readers for the stored product master and sales history.

Each reader names only the columns the library uses, so Parquet column pruning keeps
large free-text columns (product descriptions) out of every scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SALES_SCHEMA = (
    "product_id bigint, price double, units double, date string, "
    "loaded_at timestamp_ntz, source_file string, _c0 bigint"
)


def table_path(folder: str, name: str) -> str:
    """Location of a stored table inside a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product master as stored (all columns; callers select what they need)."""
    return read_table(spark, folder, "products")


def read_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales history as delivered, repeats and dirty values included."""
    return read_table(spark, folder, "sales_history")


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of uploaded CSV files, one row per physical line."""
    return read_table(spark, folder, "csv_lines")
