"""The indicator encoding and the design matrix of the demand model.

The model itself never materialises the design matrix (it fits from moments); these
operators expose the same layout for inspection, for scoring new rows, and for the
iterative solver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curdle.functions.cleaning import nan_to_null
from curdle.operators.model import FACTORS, NUMERIC


def level_counts(fact: DataFrame) -> DataFrame:
    """One row per (factor, non-null level) with the number of fact rows holding it."""
    parts = [
        fact.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("level"))
        .agg(F.count(F.lit(1)).alias("n_ones"))
        .select(F.lit(i).alias("block"), F.lit(col).alias("factor"), F.lit(prefix).alias("prefix"), "level", "n_ones")
        for i, (col, prefix) in enumerate(FACTORS)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def one_hot(fact: DataFrame) -> DataFrame:
    """Indicator name, position (brand block, then flavour block, each sorted) and n_ones.

    The ordering window runs over the level table, whose size is the number of levels.
    """
    order = Window.orderBy("block", "level")
    return level_counts(fact).select(
        F.concat(F.col("prefix"), F.lit("_"), F.col("level")).alias("indicator"),
        (F.row_number().over(order) - 1).cast("int").alias("position"),
        F.col("n_ones").cast("bigint"),
    )


def layout(fact: DataFrame) -> DataFrame:
    """Position of each (factor, level) among the indicators, as in ``one_hot``."""
    order = Window.orderBy("block", "level")
    return level_counts(fact).select("factor", "level", (F.row_number().over(order) - 1).cast("int").alias("position"))


def encode(rows: DataFrame, positions: DataFrame, keep: Sequence[str] = (), numeric: Sequence[str] = NUMERIC) -> DataFrame:
    """Features of any rows in a training ``layout``: ``keep`` columns, then ``indices`` and ``values``.

    The numeric features come first, in the order given and zero where absent, null or NaN;
    each level's indicator follows at its position. Only set indicators are listed, so a row's
    size does not grow with the number of levels. Levels that the layout lacks set none.
    """
    values = [
        F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(0.0)) if c in rows.columns else F.lit(0.0)
        for c in numeric
    ]
    factors = [col for col, _ in FACTORS if col in rows.columns]
    out = rows.select(*keep, F.array(*values).alias("values"), *[F.col(c).alias(f"_{c}") for c in factors])
    for col in factors:
        known = positions.where(F.col("factor") == col).select(
            F.col("level").alias(f"_{col}"), (F.col("position") + len(numeric)).alias(f"_{col}_at")
        )
        out = out.join(known, f"_{col}", "left")
    found = F.array_compact(F.array(*[F.col(f"_{c}_at") for c in factors])) if factors else F.array().cast("array<int>")
    return out.select(
        *keep,
        F.concat(F.lit(list(range(len(numeric)))), found).alias("indices"),
        F.concat("values", F.transform(found, lambda _: F.lit(1.0))).alias("values"),
    )
