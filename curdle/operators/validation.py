"""How well the pooled demand model holds up: out-of-sample fit and sensitivity to spelling.

Every R^2 the analysis prints is in-sample. ``holdout_report`` fits the model on the
sales that had arrived before a cut-off and scores it on the sales that arrived after,
the way the model is used in practice (fit on what is known, price what comes next).
``merged_levels_report`` refits the model with brand and flavour texts merged by their
normal form, to show how far spelling variants of one name move the slope and the fit.

Both are a few aggregation passes: the cut-off is an exact quantile of arrival times,
the fit is one pass of cell moments, and scoring is one more aggregation. Nothing
proportional to the data reaches the driver.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curdle.functions.cleaning import epoch_seconds
from curdle.functions.text import normal_form
from curdle.operators.fact import enrich_sales
from curdle.operators.grouping import quantile_of
from curdle.operators.model import FACTORS, DemandModel, fit_demand
from curdle.operators.scoring import as_table, predicted

TRAIN_SHARE = 0.8

HOLDOUT_SCHEMA = (
    "cutoff timestamp_ntz, n_train bigint, n_test bigint, r2_train double, r2_test double, "
    "rmse_test double, price_slope double, n_unseen_test bigint"
)
MERGED_SCHEMA = "variant string, n_brand_levels int, n_flavour_levels int, price_slope double, r2 double"


def arrival_cutoff(fact: DataFrame, share: float = TRAIN_SHARE) -> datetime.datetime | None:
    """The exact ``share`` quantile of arrival times (loaded_at), as a wall-clock time."""
    seconds = quantile_of(fact.select(epoch_seconds("loaded_at").alias("t")), "t", share)
    if seconds is None:
        return None
    return datetime.datetime(1970, 1, 1) + datetime.timedelta(microseconds=round(seconds * 1e6))


def score(fact: DataFrame, model: DemandModel) -> dict:
    """Rows, sum of squared errors and total sum of squares of units under ``model``.

    Unseen or null levels add nothing to a prediction; ``n_unseen`` counts rows with a
    brand or flavour text the model never saw.
    """
    seen = {factor: sorted(model.effects(factor)) for factor, _ in FACTORS}
    unseen = F.lit(False)
    for factor, levels in seen.items():
        known = F.col(factor).isin(levels) if levels else F.lit(False)
        unseen = unseen | (F.col(factor).isNotNull() & ~known)
    scored = predicted(fact, as_table(fact.sparkSession, model), price=F.col("price"))
    row = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("units") - F.col("pred_units")) ** 2).alias("sse"),
        (F.var_pop("units") * F.count("units")).alias("sst"),
        F.count_if(unseen).alias("n_unseen"),
    ).first()
    return row.asDict()


def holdout_report(fact: DataFrame, cutoff: datetime.datetime | None = None, share: float = TRAIN_SHARE) -> DataFrame:
    """One row: the cut-off, row counts, in- and out-of-sample R^2, test RMSE and slope.

    ``fact`` must carry loaded_at. Rows that arrived before the cut-off train the model;
    the rest test it. Out-of-sample R^2 is 1 - SSE / SST over the test rows, with SST
    around the test rows' own mean, so it can be negative for a model worse than that
    mean. Without a cut-off the ``share`` quantile of arrival times is used.
    """
    spark: SparkSession = fact.sparkSession
    if cutoff is None:
        cutoff = arrival_cutoff(fact, share)
    if cutoff is None:
        return spark.createDataFrame([], HOLDOUT_SCHEMA)
    # as wall-clock text, so neither the Python nor the session time zone shifts it
    at = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    train = fact.where(F.col("loaded_at") < at)
    test = fact.where(F.col("loaded_at") >= at)
    model = fit_demand(train)
    s = score(test, model)
    n_test = int(s["n"])
    r2_test = None
    rmse = None
    if n_test:
        rmse = (s["sse"] / n_test) ** 0.5
        if s["sst"]:
            r2_test = 1.0 - s["sse"] / s["sst"]
    row = (cutoff, model.n_rows, n_test, model.r2, r2_test, rmse, model.price_slope, int(s["n_unseen"]))
    return spark.createDataFrame([row], HOLDOUT_SCHEMA)


def merge_spellings(products: DataFrame) -> DataFrame:
    """Products with brand and flavour replaced by their normal form.

    The text rule runs once per product row, before the join with sales, never per sale.
    """
    return products.withColumn("brand", normal_form("brand")).withColumn("flavour", normal_form("flavour"))


def merged_levels_report(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Two rows, 'as_stored' and 'merged': level counts, price slope and R^2 of each fit."""
    rows = []
    for variant, prods in (("as_stored", products), ("merged", merge_spellings(products))):
        model = fit_demand(enrich_sales(sales, prods))
        n_levels = {factor: len(model.effects(factor)) for factor, _ in FACTORS}
        rows.append((variant, n_levels["brand"], n_levels["flavour"], model.price_slope, model.r2))
    return sales.sparkSession.createDataFrame(rows, MERGED_SCHEMA)
