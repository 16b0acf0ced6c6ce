"""Whether buyers switch between comparable products when prices change.

Units of a product in a week are explained by its own price and by its rivals' (other products of the
same volume and pack size), with an effect for each product and each week. Product effects are taken
out within each product, and week effects by a system with one row for each week. That system grows
with the calendar only, so it is solved on the driver whatever the number of products and sales.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curdle.operators.fact import clean_products, clean_sales
from curdle.operators.pricing import trimmed_price_bounds
from curdle.storage import with_checkpoint_dir

MEASURES = ("units", "own", "rival")
#: Shares of a price's spread that rounding may leave where other terms explain it fully.
UNEXPLAINED, APART = 1e-10, 1e-8
RESULT = "own_slope double, own_error double, rival_slope double, rival_error double, n_rows long, n_products long"


def product_weeks(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units, own mean price and rivals' mean price for each product and week that has rivals.

    Only plausible prices count (see ``trimmed_price_bounds``). ``week`` numbers the weeks from Monday
    to Sunday. Sales are first summed per product, week and price, which spreads a hot product.
    """
    with_checkpoint_dir(sales.sparkSession)
    week = F.floor(F.datediff("date", F.lit("1970-01-05")) / 7).alias("week")
    priced = clean_sales(sales).where("product_id is not null and price > 0 and date is not null")
    per_price = priced.groupBy("product_id", week, "price").agg(F.count("*").alias("n"), F.sum("units").alias("units"))
    highest = trimmed_price_bounds(sales).select("product_id", "pmax")
    packs = clean_products(products).where("volume_g is not null and packsize is not null")
    weeks = (
        per_price.join(highest, "product_id")
        .where("price <= pmax")
        .groupBy("product_id", "week")
        .agg(F.sum("units").alias("units"), (F.sum(F.col("price") * F.col("n")) / F.sum("n")).alias("own"))
        .join(packs.select("product_id", "volume_g", "packsize"), "product_id")
        .checkpoint()
    )
    pack = ["volume_g", "packsize", "week"]
    totals = weeks.groupBy(*pack).agg(F.count("*").alias("n"), F.sum("own").alias("total")).where("n > 1")
    rival = (F.col("total") - F.col("own")) / (F.col("n") - 1)
    return weeks.join(totals, pack).select("product_id", "week", "units", "own", rival.alias("rival"))


def _cross_products(weeks: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Sum, over a task's products, the products of all week indicators and measures less their means."""
    k = len(weeks)

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((k + len(MEASURES), k + len(MEASURES)))
        for batch in batches:
            for row in batch.itertuples(index=False):
                at = np.searchsorted(weeks, row.week)
                values = np.column_stack([getattr(row, name) for name in MEASURES])
                values = values - values.mean(0)
                sums[np.ix_(at, at)] -= 1 / len(at)
                sums[at, at] += 1
                sums[at, k:] += values
                sums[k:, k:] += values.T @ values
        i, j = np.nonzero(sums)
        yield pd.DataFrame({"i": i, "j": j, "value": sums[i, j]})

    return total


def _slopes(left: np.ndarray, raw: np.ndarray) -> tuple[list[int], np.ndarray]:
    """The determined prices among own (0) and rival (1), and their slopes.

    ``left`` holds the cross products of the measures after all effects, ``raw`` each price's sum of
    squares before. Two prices that move as one leave both slopes open.
    """
    spread = left[1:, 1:]
    known = [i for i in (0, 1) if spread[i, i] > UNEXPLAINED * raw[i]]
    if len(known) == 2 and spread[0, 0] * spread[1, 1] - spread[0, 1] ** 2 <= APART * spread[0, 0] * spread[1, 1]:
        known = []
    return known, np.linalg.solve(spread[np.ix_(known, known)], left[1:, 0][known]) if known else np.zeros(0)


def substitution_effect(sales: DataFrame, products: DataFrame) -> DataFrame:
    """One row: the slopes of units on own and on rival price, with errors clustered by product.

    A slope that the data leave open is null, as is its error. A positive rival slope means that
    buyers come when rivals get dearer.
    """
    spark = sales.sparkSession
    panel = product_weeks(sales, products).checkpoint()
    size = panel.agg(
        F.count("*").alias("n_rows"), F.count_distinct("product_id").alias("n_products"),
        F.sum(F.col("own") ** 2).alias("own"), F.sum(F.col("rival") ** 2).alias("rival"),
    ).first()
    if not size.n_rows:
        return spark.createDataFrame([(None, None, None, None, 0, 0)], RESULT)
    weeks = np.array(sorted(row.week for row in panel.select("week").distinct().collect()))  # sized by the calendar
    k = len(weeks)
    lists = panel.groupBy("product_id").agg(F.collect_list(F.struct("week", *MEASURES)).alias("rows"))
    tasks = lists.select(*[F.col(f"rows.{name}").alias(name) for name in ("week", *MEASURES)]).mapInPandas(
        _cross_products(weeks), "i int, j int, value double"
    )
    sums = np.zeros((k + len(MEASURES), k + len(MEASURES)))
    cells = tasks.groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    sums[cells["i"], cells["j"]] = cells["value"]
    effects = np.linalg.pinv(sums[:k, :k], rcond=1e-10, hermitian=True) @ sums[:k, k:]
    left = sums[k:, k:] - sums[:k, k:].T @ effects
    known, slopes = _slopes(left, np.array([size.own, size.rival]))
    found: list[float | None] = [None] * 4
    if known:
        names = [MEASURES[1 + i] for i in known]
        of_week = spark.createDataFrame(
            [(int(week), *map(float, row)) for week, row in zip(weeks, effects)],
            "week long, " + ", ".join(f"{name}_effect double" for name in MEASURES),
        )
        rows = panel.join(of_week, "week").select(
            "product_id", *[(F.col(name) - F.col(f"{name}_effect")).alias(name) for name in MEASURES]
        )
        unexplained = F.col("units") - sum(float(slope) * F.col(name) for name, slope in zip(names, slopes))
        scores = rows.withColumn("left", unexplained).groupBy("product_id").agg(
            *[(F.count("*") * F.covar_pop(name, "left")).alias(name) for name in names]
        )
        products_of = [F.sum(F.col(a) * F.col(b)) for a in names for b in names]
        between = np.array(scores.agg(*products_of).first(), dtype=float).reshape(len(names), -1)
        inverse = np.linalg.inv(left[1:, 1:][np.ix_(known, known)])
        errors = np.sqrt(np.diag(inverse @ between @ inverse))
        for i, slope, error in zip(known, slopes, errors):
            found[2 * i], found[2 * i + 1] = float(slope), float(error)
    return spark.createDataFrame([(*found, size.n_rows, size.n_products)], RESULT)
