"""What-if valuations over the whole fact table: a uniform price change and delisting.

The promotion re-prices every sales row, predicts its units with the fitted model (no
refit, no floor) and sums price x units. Delisting removes every sale of the brands whose
mean units are at or below a quantile of the brand means and sums the observed revenue
left, with no substitution of demand. Both follow from sums per brand and flavour that the
model's fit gathers, so after a fit the fact table is not read again. Delisting alone comes from
per-brand totals (one pre-aggregated pass), so the fact is never joined to the weak set.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curdle.operators.fact import clean_products, clean_sales
from curdle.operators.grouping import group_performance
from curdle.operators.model import NUMERIC, DemandModel, Moments, collect_moments
from curdle.storage import with_checkpoint_dir

PROMO_FACTOR = 0.9
WEAK_QUANTILE = 0.10
SWEEP_FACTORS = (0.80, 0.85, 0.90, 0.95, 1.00, 1.05, 1.10)
SWEEP_QUANTILES = (0.05, 0.10, 0.20, 0.30)


def promo_by_cell(moments: Moments, model: DemandModel, factors: Sequence[float]) -> np.ndarray:
    """Predicted revenue of each (brand, flavour) cell if all its prices were scaled by each factor.

    At factor f a sale brings f * price * (base units + f * slope * price). Summed over a cell this
    takes only its sums of price, of price times each attribute, and of price squared, all of which
    the fit has gathered. A sale without a price counts as price 0 and brings nothing.
    """
    slopes = np.array([dict(model.numeric).get(name, 0.0) for name in NUMERIC])
    effects = {(factor, level): effect for factor, level, effect in model.levels}
    values = np.zeros((len(moments.cells), len(factors)))
    f = np.array(factors)
    for i, (brand, flavour, n, mean, spread, _) in enumerate(moments.cells):
        products = n * (spread[0, :3] + mean[0] * mean[:3])  # of price with price, volume and pack size
        base = model.intercept + effects.get(("brand", brand), 0.0) + effects.get(("flavour", flavour), 0.0)
        values[i] = f * (base * n * mean[0] + slopes[1:] @ products[1:]) + f * f * slopes[0] * products[0]
    return values


def _observed(moments: Moments) -> np.ndarray:
    """Observed revenue of each cell."""
    return np.array([n * (spread[0, 3] + mean[0] * mean[3]) for _, _, n, mean, spread, _ in moments.cells])


def promo_revenue(fact: DataFrame, model: DemandModel, factor: float = PROMO_FACTOR, moments: Moments | None = None) -> DataFrame:
    """Predicted total revenue if every row's price were scaled by factor.

    ``moments`` are those of the fact; given the ones the model was fitted on, nothing is read again.
    """
    total = promo_by_cell(moments or collect_moments(fact), model, [factor]).sum()
    return fact.sparkSession.createDataFrame([(float(total),)], "revenue double")


def promo_revenue_sweep(
    fact: DataFrame, model: DemandModel, factors: Sequence[float] = SWEEP_FACTORS, moments: Moments | None = None
) -> DataFrame:
    """Predicted revenue per uniform price factor against observed revenue."""
    moments = moments or collect_moments(fact)
    observed = float(_observed(moments).sum())
    totals = promo_by_cell(moments, model, factors).sum(0).tolist()
    rows = [(float(factor), total, total - observed) for factor, total in zip(factors, totals)]
    return fact.sparkSession.createDataFrame(rows, "factor double, revenue double, delta double")


def brand_values(fact: DataFrame, model: DemandModel, factor: float, moments: Moments | None = None) -> DataFrame:
    """Mean units, observed and promo revenue of each brand, the null one included."""
    moments = moments or collect_moments(fact)
    sums: dict[str | None, np.ndarray] = {}
    values = zip(moments.cells, _observed(moments), promo_by_cell(moments, model, [factor])[:, 0])
    for (brand, _, n, _, _, units), observed, promo in values:
        sums[brand] = sums.get(brand, 0) + np.array([n, units, observed, promo])
    rows = [(brand, units / n, observed, promo) for brand, (n, units, observed, promo) in ((b, v.tolist()) for b, v in sums.items())]
    return fact.sparkSession.createDataFrame(rows, "brand string, mean_units double, revenue double, promo double")


def promo_revenue_by_brand(
    fact: DataFrame, model: DemandModel, factor: float = PROMO_FACTOR, moments: Moments | None = None
) -> DataFrame:
    """Observed against predicted revenue after the price change, per non-null brand."""
    values = brand_values(fact, model, factor, moments).where(F.col("brand").isNotNull())
    return values.select("brand", F.col("revenue").alias("observed"), "promo", (F.col("promo") - F.col("revenue")).alias("delta"))


def brand_cutoffs(fact: DataFrame, quantiles: Sequence[float], by: str = "brand") -> DataFrame:
    """Mean units per brand with the cutoff at each quantile of those means, as array c.

    The quantile runs over the per-brand table, whose size is the number of brands.
    """
    perf = group_performance(fact, by)
    whole = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return perf.withColumn("c", F.percentile(F.col("mean_units"), F.array(*[F.lit(float(q)) for q in quantiles])).over(whole))


def low_performers(fact: DataFrame, q: float = WEAK_QUANTILE, by: str = "brand") -> DataFrame:
    """Brands whose mean units are at or below the q-quantile of brand means."""
    perf = brand_cutoffs(fact, [q], by).withColumn("cutoff", F.col("c")[0])
    return perf.where(F.col("mean_units") <= F.col("cutoff")).select(by, "mean_units", "cutoff")


def fact_without_weak_brands(fact: DataFrame, q: float = WEAK_QUANTILE, by: str = "brand") -> DataFrame:
    """The fact rows of every brand that is not weak; null-brand rows stay."""
    return fact.join(low_performers(fact, q, by).select(by), by, "left_anti")


def brand_totals(fact: DataFrame, by: str = "brand") -> DataFrame:
    """One row per brand (the null brand included): mean units and observed revenue.

    Every delisting figure is a function of these totals, so the fact table is read once, combined
    map-side, and never joined to the weak set.
    """
    return fact.groupBy(by).agg(F.avg("units").alias("mean_units"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))


def _with_cutoffs(totals: DataFrame, quantiles: Sequence[float], by: str = "brand") -> DataFrame:
    whole = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    means = F.when(F.col(by).isNotNull(), F.col("mean_units"))
    cuts = F.percentile(means, F.array(*[F.lit(float(q)) for q in quantiles])).over(whole)
    return totals.withColumn("c", cuts)


def _delist_aggs(quantiles: Sequence[float], by: str = "brand") -> list[Column]:
    out = []
    for i, _ in enumerate(quantiles):
        weak = F.col(by).isNotNull() & (F.col("mean_units") <= F.col("c")[i])
        out += [
            F.max(F.col("c")[i]).alias(f"cut{i}"),
            F.count_if(weak).alias(f"n{i}"),
            F.coalesce(F.sum(F.when(~weak, F.col("revenue"))), F.lit(0.0)).alias(f"rev{i}"),
        ]
    return out


def delist_revenue(fact: DataFrame, q: float = WEAK_QUANTILE, by: str = "brand") -> DataFrame:
    """Number of weak brands and the observed revenue left without their sales."""
    row = _with_cutoffs(brand_totals(fact, by), [q], by).agg(*_delist_aggs([q], by))
    return row.select(F.col("n0").cast("bigint").alias("n_delisted"), F.col("rev0").alias("revenue"))


def delist_break_even(sales: DataFrame, products: DataFrame, q: float = WEAK_QUANTILE) -> DataFrame:
    """Per weak brand, the share of its buyers who must switch for total revenue to hold without it.

    A buyer can switch to any product of the same volume and pack size whose brand stays; a unit then
    earns what those products earn per unit, and nothing where there are none. Sales are summed per
    product before they meet any attribute, and all else follows from sums per brand and pack, which
    are kept so that sales are read once.
    """
    with_checkpoint_dir(sales.sparkSession)
    revenue = F.col("price") * F.col("units")
    earning = F.when(revenue.isNotNull(), F.col("units"))
    sums = {"n": F.count("units"), "all_units": F.sum("units"), "n_earning": F.count(earning),
            "units": F.sum(earning), "revenue": F.sum(revenue)}
    per_product = clean_sales(sales).groupBy("product_id").agg(*[total.alias(name) for name, total in sums.items()])
    packs = (
        per_product.join(clean_products(products), "product_id", "left")
        .groupBy("brand", "volume_g", "packsize")
        .agg(*[F.sum(name).alias(name) for name in sums])
        .checkpoint()
    )
    means = packs.where("brand is not null").groupBy("brand").agg((F.sum("all_units") / F.sum("n")).alias("mean_units"))
    weak = _with_cutoffs(means, [q]).where(F.col("mean_units") <= F.col("c")[0]).select("brand")
    earnings = F.sum("revenue") / F.when(F.sum("units") > 0, F.sum("units"))
    substitutes = packs.where("n_earning > 0").join(weak, "brand", "left_anti").groupBy("volume_g", "packsize").agg(
        earnings.alias("per_unit")
    )
    lost = packs.where("n_earning > 0").join(weak, "brand").join(substitutes, ["volume_g", "packsize"], "left")
    switched = F.sum(F.col("units") * F.coalesce("per_unit", F.lit(0.0)))
    return lost.groupBy("brand").agg(
        F.sum("units").alias("lost_units"), F.sum("revenue").alias("lost_revenue"), switched.alias("switch_revenue")
    ).withColumn("break_even_pct", 100 * F.col("lost_revenue") / F.when(F.col("switch_revenue") > 0, F.col("switch_revenue")))


def delist_cutoff_sweep(fact: DataFrame, quantiles: Sequence[float] = SWEEP_QUANTILES, by: str = "brand") -> DataFrame:
    """Cutoff, brands removed and revenue left for each weak-brand quantile; one scan."""
    row = _with_cutoffs(brand_totals(fact, by), quantiles, by).agg(*_delist_aggs(quantiles, by))
    parts = ", ".join(f"CAST({q!r} AS DOUBLE), cut{i}, CAST(n{i} AS BIGINT), rev{i}" for i, q in enumerate(quantiles))
    return row.select(F.expr(f"stack({len(quantiles)}, {parts}) AS (q, cutoff, n_delisted, revenue)"))


def compare_scenarios(
    fact: DataFrame, model: DemandModel, factor: float = PROMO_FACTOR, q: float = WEAK_QUANTILE, moments: Moments | None = None
) -> DataFrame:
    """Observed revenue against the promotion and the delisting, with deltas."""
    totals = _with_cutoffs(brand_values(fact, model, factor, moments), [q])
    row = totals.agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("base"),
        F.coalesce(F.sum("promo"), F.lit(0.0)).alias("promo"),
        *_delist_aggs([q]),
    )
    stacked = row.select(
        "base", F.expr("stack(3, 'base', base, 'promo_10pct', promo, 'delist_weak_brands', rev0) AS (scenario, revenue)")
    )
    delta = F.col("revenue") - F.col("base")
    return stacked.select(
        "scenario",
        "revenue",
        delta.alias("delta"),
        F.when(F.col("base") != 0, F.lit(100.0) * delta / F.col("base")).alias("delta_pct"),
    )
