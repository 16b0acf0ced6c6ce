"""CSV upload parsing, the date rule, text variants and duplicate handling on built rows."""

import datetime

from pyspark.sql import functions as F

from curdle.functions.cleaning import parse_sale_date, round_half_even
from curdle.functions.text import normal_form_text
from curdle.operators import quality
from curdle.sources.tables import SALES_SCHEMA


def test_date_rule_and_rounding(spark):
    df = spark.createDataFrame(
        [("2024-01-02",), ("2024-02-30",), ("junk",), ("",), ("03/01/2022",), ("2023-05-06 07:08:09",), (None,)], "d string"
    )
    got = [r[0] for r in df.select(parse_sale_date("d")).collect()]
    assert got == [datetime.datetime(2024, 1, 2), None, None, None, None, datetime.datetime(2023, 5, 6, 7, 8, 9), None]
    r = spark.createDataFrame([(0.25,), (0.75,), (-0.04,)], "x double").select(round_half_even("x", 1)).collect()
    assert [x[0] for x in r] == [0.2, 0.8, 0.0]


def test_text_variants(spark):
    assert normal_form_text("  ALDER brook ") == "alder brook"
    assert normal_form_text("Crème") == normal_form_text("Crème")
    products = spark.createDataFrame(
        [(1, "Alderbrook", "plain"), (2, "Alderbrook", "plain "), (3, "  ALDERBROOK", "x"), (4, "Solo", None)],
        "product_id bigint, brand string, flavour string",
    )
    got = {tuple(r) for r in quality.brand_text_variants(products).collect()}
    assert got == {
        ("brand", "Alderbrook", "alderbrook", 2), ("brand", "  ALDERBROOK", "alderbrook", 1),
        ("flavour", "plain", "plain", 1), ("flavour", "plain ", "plain", 1),
    }


def test_repeats_and_deduplication(spark):
    nan = float("nan")
    rows = [(1, nan, 2.0, "d", "f", 0), (1, nan, 2.0, "d", "f", 0), (1, 1.0, 2.0, "d", "f", 1), (None, None, 1.0, None, "f", 2), (None, None, 1.0, None, "f", 2), (None, None, 1.0, None, "f", 2)]
    sales = spark.createDataFrame(rows, "product_id bigint, price double, units double, date string, source_file string, _c0 bigint")
    reps = {(r._c0, r.copies) for r in quality.repeated_sales_rows(sales).collect()}
    assert reps == {(0, 2), (2, 3)}
    assert quality.deduplicate_sales(sales).count() == 3
    assert quality.deduplicate_sales(sales).where(F.isnan("price")).count() == 1


def test_repeated_rows_are_dealt_over_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 10)
    loaded_at = datetime.datetime(2024, 1, 2)
    rows = [(None, float("nan"), 1.0, None, loaded_at, "a", i) for i in range(100)]
    other = (None, 2.0, 1.0, None, loaded_at, "a", 5)
    sales = spark.createDataFrame([*rows, rows[3], rows[3], rows[7], other], SALES_SCHEMA)
    copies = quality.repeated_copies(sales)
    assert copies.rdd.getNumPartitions() == 11
    assert {(row["_c0"], row.copies) for row in copies.collect()} == {(3, 3), (7, 2)}
