"""Profiles of the fact table without joining every sale to its product.

The fact's columns come from two tables: a sale's own, and those of its product. A column of sales is
profiled on the sales alone. A product's attribute takes the same value in all its sales, so it is
profiled on products, each counted as often as it sells. Only correlations need both: sales are summed
by product first, and the sums then meet the attributes.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curdle.operators import profiling
from curdle.operators.fact import ATTRIBUTES, FACT_COLUMNS, clean_products, clean_sales

#: Column of the product part that holds how many sales a row stands for.
WEIGHT = "n_sales"


@dataclasses.dataclass(frozen=True)
class Star:
    """The fact's columns of sales, and its columns of products with ``n_sales``."""

    sales: DataFrame
    products: DataFrame


def star(sales: DataFrame, products: DataFrame) -> Star:
    """The two parts of the fact table; unknown and missing products count with null attributes.

    Sales per product are counted once, with map-side combining, and kept in the shared folder.
    """
    from curdle.storage import run_dir

    own = clean_sales(sales).withColumn("revenue", F.col("price") * F.col("units"))
    sold = own.groupBy("product_id").agg(F.count(F.lit(1)).alias(WEIGHT))
    described = sold.join(clean_products(products), "product_id", "left").groupBy(*ATTRIBUTES).agg(F.sum(WEIGHT).alias(WEIGHT))
    path = run_dir(sales.sparkSession, "attribute_counts")
    described.write.parquet(path)
    return Star(own, sales.sparkSession.read.schema(described.schema).parquet(path))


def of_both(fact: Star, profile: Callable[..., DataFrame], **options) -> DataFrame:
    """A profile that has rows for single columns, over all columns of the fact."""
    return profile(fact.sales, **options).unionByName(profile(fact.products, weight=WEIGHT, **options))


def role_counts(fact: Star) -> DataFrame:
    """Rows, columns and the size of each role list."""
    n_rows, roles = profiling.classify(fact.sales, exact=False)
    _, of_products = profiling.classify(fact.products, exact=False, weight=WEIGHT)
    return profiling.role_sizes(fact.sales.sparkSession, n_rows, [*roles, *of_products])


def correlation_matrix(sales: DataFrame, products: DataFrame, fact: Star) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric fact columns.

    Sums of sales columns and of their products are taken per product and per set of columns that are
    present; each attribute then multiplies whole sums.
    """
    own, moments = profiling.numeric_columns(fact.sales)
    others, of_products = profiling.numeric_columns(fact.products, weight=WEIGHT)
    moments |= of_products
    shift = {c: float(moments[c][1] or 0.0) for c in (*own, *others)}
    keyed = fact.sales.select(
        F.col("product_id").alias("_key"),
        *[(profiling.numeric_value(fact.sales, c) - shift[c]).alias(f"d{i}") for i, c in enumerate(own)],
    )
    present = F.concat(F.lit(""), *[F.when(F.col(f"d{i}").isNull(), "0").otherwise("1") for i in range(len(own))])
    places = range(len(own))
    sums = keyed.withColumn("mask", present).groupBy("_key", "mask").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(f"d{i}").alias(f"s{i}") for i in places],
        *[F.min(f"d{i}").alias(f"lo{i}") for i in places], *[F.max(f"d{i}").alias(f"hi{i}") for i in places],
        *[F.sum(F.col(f"d{i}") * F.col(f"d{j}")).alias(f"p{i}_{j}") for i in places for j in places if i <= j],
    )
    described = clean_products(products)
    attributes = described.select(
        F.col("product_id").alias("_key"),
        *[(profiling.numeric_value(described, c) - shift[c]).alias(f"z{i}") for i, c in enumerate(others)],
    )
    joined = sums.join(attributes, "_key", "left")
    columns, k = [*own, *others], len(own)
    total = [F.sum("n").alias("n")]
    for i in range(len(columns)):
        z = F.col(f"z{i - k}") if i >= k else None
        total.append(F.sum(f"s{i}" if i < k else F.col("n") * z).alias(f"s{i}"))
        total += [F.min(f"lo{i}" if i < k else z).alias(f"lo{i}"), F.max(f"hi{i}" if i < k else z).alias(f"hi{i}")]
        for j in range(i, len(columns)):
            other = F.col(f"z{j - k}") if j >= k else None
            if j < k:
                product = F.col(f"p{i}_{j}")
            else:
                product = F.col(f"s{i}") * other if i < k else F.col("n") * z * other
            total.append(F.sum(product).alias(f"p{i}_{j}"))
    mask = F.concat("mask", *[F.when(F.col(f"z{i}").isNull(), "0").otherwise("1") for i in range(len(others))])
    groups = joined.withColumn("mask", mask).groupBy("mask").agg(*total).collect()  # at most one for each set of columns
    return profiling.correlations(sales.sparkSession, columns, groups)


def in_fact_order(fact: Star) -> list[tuple[int, str, str]]:
    """Position, name and type of each fact column."""
    types = dict(fact.sales.dtypes) | dict(fact.products.dtypes)
    return [(i, c, types[c]) for i, c in enumerate(FACT_COLUMNS)]
