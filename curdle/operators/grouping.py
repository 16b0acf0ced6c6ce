"""Grouped statistics of the fact table.

Every aggregation here has a partial (map-side) step, so a group holding a large share of
the rows (a hot brand or product) is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curdle.functions.cleaning import round_half_even, usable
from curdle.operators.fact import clean_products, clean_sales
from curdle.operators.quantiles import exact_quantiles


def group_stats(fact: DataFrame, by: str, value: str = "units", decimals: int = 1) -> DataFrame:
    """Mean, sample std, min, max (rounded half to even) and non-null count of a value per key.

    Null keys form no group; a one-row group has a null std.
    """
    v = F.col(value)
    return (
        fact.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(
            F.avg(v).alias("mean_units"),
            F.stddev_samp(v).alias("std_units"),
            F.min(v).alias("min_units"),
            F.max(v).alias("max_units"),
            F.count(v).alias("n_units"),
        )
        .select(
            by,
            *[round_half_even(c, decimals).alias(c) for c in ("mean_units", "std_units", "min_units", "max_units")],
            F.col("n_units").cast("bigint"),
        )
    )


def group_performance(fact: DataFrame, by: str = "brand") -> DataFrame:
    """Unrounded mean units per non-null key."""
    return fact.where(F.col(by).isNotNull()).groupBy(by).agg(F.avg("units").alias("mean_units"))


def quantile_of(frame: DataFrame, value: str, q: float) -> float | None:
    """Exact linear-interpolated quantile of one column; None when it has no values."""
    res = exact_quantiles(frame.select(F.lit("v").alias("k"), F.col(value)), "k", value, [q])
    if "v" not in res:
        return None
    return res["v"][1][0]


def performance_cutoff(perf: DataFrame, q: float = 0.10) -> float | None:
    """The q-quantile of the per-group means, each group counting once."""
    return quantile_of(perf, "mean_units", q)


def total_revenue(fact: DataFrame) -> DataFrame:
    """Sum of non-null revenue; 0 when no row has revenue."""
    return fact.agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))


def brand_revenue(fact: DataFrame) -> DataFrame:
    """Rows, units, revenue and share of total revenue per non-null brand.

    The total includes null-brand rows. It is summed over the per-brand result (one row
    per brand plus the null group) by a window, so the fact table is scanned once.
    """
    per = fact.groupBy("brand").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("units").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )
    total = F.sum("revenue").over(_all_rows())
    return per.withColumn("total", total).where(F.col("brand").isNotNull()).select(
        "brand",
        F.col("n_rows").cast("bigint"),
        "units",
        "revenue",
        F.when(F.col("total") != 0, F.lit(100.0) * F.col("revenue") / F.col("total")).alias("share_pct"),
    )


def _all_rows():
    from pyspark.sql import Window

    return Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def product_sales_summary(sales: DataFrame) -> DataFrame:
    """Per non-null product_id of the raw sales: rows, priced rows, units, revenue, date span."""
    from curdle.functions.cleaning import parse_sale_date

    ok = usable("price")
    return (
        sales.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(ok).alias("n_priced"),
            F.sum("units").alias("units"),
            F.coalesce(F.sum(F.when(ok, F.col("price") * F.col("units"))), F.lit(0.0)).alias("revenue"),
            F.min(parse_sale_date("date")).alias("first_date"),
            F.max(parse_sale_date("date")).alias("last_date"),
        )
        .select(
            "product_id", F.col("n_rows").cast("bigint"), F.col("n_priced").cast("bigint"),
            "units", "revenue", "first_date", "last_date",
        )
    )


def per_product_demand_lines(sales: DataFrame) -> DataFrame:
    """A separate least-squares line of units on price per product (the write-up's variant).

    slope = cov(price, units) / var(price) over rows with a usable price; null when fewer
    than two distinct prices remain. One aggregation: unusable prices simply drop out of
    the conditional aggregates.
    """
    ok = usable("price")
    price = F.when(ok, F.col("price"))
    units = F.when(ok, F.col("units"))
    g = (
        sales.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count_if(ok).alias("n_obs"),
            F.covar_pop(price, units).alias("cov"),
            F.var_pop(price).alias("var"),
            F.avg(price).alias("mp"),
            F.avg(units).alias("mu"),
            F.min(price).alias("lo"),
            F.max(price).alias("hi"),
        )
    )
    slope = F.when(F.col("hi") > F.col("lo"), F.col("cov") / F.col("var"))
    return g.select(
        "product_id",
        F.col("n_obs").cast("bigint"),
        slope.alias("slope"),
        (F.col("mu") - slope * F.col("mp")).alias("intercept"),
    )


def product_price_sums(sales: DataFrame) -> DataFrame:
    """Per product, over rows with a usable price: n, centred Sxx and Sxy, price and unit sums.

    One aggregation with map-side combining, so a product holding a large share of the
    sales is combined inside each task before the shuffle. Products without a usable
    price get no row.
    """
    ok = usable("price")
    price = F.when(ok, F.col("price"))
    units = F.when(ok, F.col("units"))
    return (
        sales.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count_if(ok).alias("n"),
            (F.var_pop(price) * F.count_if(ok)).alias("sxx"),
            (F.covar_pop(price, units) * F.count_if(ok)).alias("sxy"),
            F.sum(price).alias("sum_price"),
            F.sum(units).alias("sum_units"),
        )
        .where(F.col("n") > 0)
    )


def brand_within_sums(sums: DataFrame, products: DataFrame) -> DataFrame:
    """Per non-null brand: movers (products with two or more prices), n, Sxx, Sxy and means.

    ``sums`` is product_price_sums; it has one row per product, so this join carries no
    hot key whatever the sales look like.
    """
    brands = products.where(F.col("brand").isNotNull()).select("product_id", "brand")
    return sums.join(brands, "product_id").groupBy("brand").agg(
        F.count_if(F.col("sxx") > 0).alias("n_products"),
        F.sum("n").alias("n_obs"),
        F.sum("sxx").alias("sxx"),
        F.sum("sxy").alias("sxy"),
        (F.sum("sum_price") / F.sum("n")).alias("mean_price"),
        (F.sum("sum_units") / F.sum("n")).alias("mean_units"),
    )


def within_slope() -> Column:
    """Sum Sxy / sum Sxx; null when no product of the group changed its price."""
    return F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))


def brand_price_response(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per brand, the within-product slope of units on price and the elasticity it implies.

    The pooled model's slope mixes price differences between products with price changes
    of one product (promotions, drift). Here each product contributes only its own
    variation: per product, the centred sums Sxx and Sxy of price and units over rows with
    a usable price; per brand, slope = sum Sxy / sum Sxx (the fixed-effects estimate),
    and elasticity = slope x mean price / mean units at the brand's means.

    Sales are first reduced to one row per product (see product_price_sums), and only
    that product-level table meets the product master. Products with fewer than two
    distinct prices add rows to the means but nothing to the slope.
    """
    per_brand = brand_within_sums(product_price_sums(sales), products)
    slope = within_slope()
    return per_brand.select(
        "brand",
        F.col("n_products").cast("bigint"),
        F.col("n_obs").cast("bigint"),
        slope.alias("within_slope"),
        "mean_price",
        "mean_units",
        F.when(F.col("mean_units") != 0, slope * F.col("mean_price") / F.col("mean_units")).alias("elasticity"),
    )


def revenue_change_drivers(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each brand's revenue change from one calendar year to the next, by cause.

    A product sold in both years adds to ``price_effect`` what its change in revenue per unit is
    worth at the new units, and to ``volume_effect`` its change in units at the old revenue per
    unit. New, dropped and unnamed products and net returns make up ``other_effect``. Sales without
    a price or date are left out.

    Sales are summed per product and year before they meet the products.
    """
    dated = clean_sales(sales).where("price is not null and units is not null and date is not null")
    yearly = dated.groupBy("product_id", F.year("date").alias("year")).agg(
        F.sum("units").alias("units"), F.sum(F.col("price") * F.col("units")).alias("revenue")
    )
    # Each year's sums count as the later ones of that year's change and the earlier ones of the next.
    both = yearly.select(
        "product_id", "units", "revenue",
        F.explode(F.create_map(F.col("year"), F.lit(True), F.col("year") + 1, F.lit(False))).alias("year", "later"),
    )
    sums = [
        F.sum(F.when(F.col("later") == later, F.col(column))).alias(f"{column}_{name}")
        for column in ("units", "revenue")
        for name, later in (("before", False), ("after", True))
    ]
    per_product = both.groupBy("product_id", "year").agg(*sums)
    branded = per_product.join(clean_products(products).select("product_id", "brand"), "product_id", "left")
    before, after = (F.coalesce(F.col(f"revenue_{name}"), F.lit(0.0)) for name in ("before", "after"))
    steady = F.col("product_id").isNotNull() & (F.col("units_before") > 0) & (F.col("units_after") > 0)
    old_rate = F.try_divide("revenue_before", "units_before")
    effects = {
        "price_effect": F.when(steady, after - F.col("units_after") * old_rate),
        "volume_effect": F.when(steady, (F.col("units_after") - F.col("units_before")) * old_rate),
        "other_effect": F.when(steady, 0.0).otherwise(after - before),
    }
    per_brand = branded.groupBy("year", "brand").agg(
        F.sum(before).alias("revenue_before"),
        F.sum(after).alias("revenue_after"),
        *[F.coalesce(F.sum(effect), F.lit(0.0)).alias(name) for name, effect in effects.items()],
        F.count("revenue_before").alias("n_before"),
        F.count("revenue_after").alias("n_after"),
    )
    year = Window.partitionBy("year")
    compared = per_brand.withColumn("whole", (F.sum("n_before").over(year) > 0) & (F.sum("n_after").over(year) > 0))
    return compared.where("whole").select("year", "brand", "revenue_before", "revenue_after", *effects)
