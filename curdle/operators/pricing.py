"""Revenue-maximising prices within guardrails drawn from observed prices.

With units = a + b*p, revenue p*(a + b*p) peaks at p* = -a / (2b) when b < 0. The peak is
clipped to [max(0.1, 0.8*pmin), 1.2*pmax] (the upper bound wins when they cross); with a
non-negative slope the product keeps its median observed price. Every step is a column
expression over one join of the product table with per-product price bounds, so pricing
runs as a single projection however many products there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curdle.functions.cleaning import nan_to_null, round_half_even
from curdle.operators.fact import clean_products
from curdle.operators.model import DemandModel
from curdle.operators.scoring import as_table, predicted

FLOOR_PRICE = 0.1
LOWER_FACTOR = 0.8
UPPER_FACTOR = 1.2
#: Prices beyond this multiple of a product's median are taken for typing errors when trimming.
TYPO_FACTOR = 10.0
#: A sale is a price cut up to the first share of the product's median price, and a regular one up
#: to the second; prices this near to a limit count as equal to it.
CUT_SHARE, REGULAR_SHARE, PRICE_TOLERANCE = 0.9, 1.1, 1e-9

PRICE_COLUMNS = (
    "product_id", "brand", "flavour", "volume_g", "packsize", "price_slope", "base_units",
    "optimal_price", "pred_units", "pred_revenue", "price_rule",
)
# Rounding of the recommendation table: column -> decimals (half to even, applied last).
PRICE_DECIMALS = {"price_slope": 6, "base_units": 2, "optimal_price": 2, "pred_units": 1, "pred_revenue": 2}


def price_bounds(sales: DataFrame) -> DataFrame:
    """Exact min, median and max observed price per product, unweighted by units.

    Rows are first reduced to (product, price, count) with map-side combining, so a hot
    product's rows spread over many tasks by price; the median then reads the weighted
    distinct prices of each product, whose number is bounded by how prices vary, not by
    how many sales there are.
    """
    priced = sales.where(F.col("product_id").isNotNull()).select(
        "product_id", nan_to_null("price").alias("price")
    )
    per_price = priced.groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("n"))
    return per_price.groupBy("product_id").agg(
        F.min("price").alias("pmin"),
        F.percentile(F.col("price"), F.lit(0.5), F.col("n")).alias("pmed"),
        F.max("price").alias("pmax"),
    )


def approx_price_bounds(sales: DataFrame, accuracy: int = 1000) -> DataFrame:
    """price_bounds with the median from a fixed-size sketch (rank error at most 1/accuracy).

    The sketch returns observed prices, so an even count would give the lower of the two middle
    ones; the mean with the price just above the middle lies between them.
    """
    priced = sales.where(F.col("product_id").isNotNull()).select(
        "product_id", nan_to_null("price").alias("price")
    )
    middle = F.percentile_approx("price", [0.5, 0.501], accuracy)
    return priced.groupBy("product_id").agg(
        F.min("price").alias("pmin"),
        ((middle[0] + middle[1]) / 2).alias("pmed"),
        F.max("price").alias("pmax"),
    )


def trimmed_price_bounds(sales: DataFrame, most: float = TYPO_FACTOR) -> DataFrame:
    """price_bounds over plausible prices alone, with the numbers of others and of plausible ones,
    ``n_ignored`` and ``n_kept``.

    Plausible are positive prices up to ``most`` times the median positive price (the lower middle
    one of an even count). Rows are first counted per (product, price), as in price_bounds.
    """
    priced = sales.select("product_id", nan_to_null("price").alias("price"))
    per_price = priced.where("product_id is not null and price is not null").groupBy("product_id", "price").agg(
        F.count(F.lit(1)).alias("n")
    )
    product = Window.partitionBy("product_id")
    positive = F.when(F.col("price") > 0, F.col("n"))
    upto = per_price.withColumn("upto", F.sum(positive).over(product.orderBy("price"))).withColumn(
        "n_positive", F.sum(positive).over(product)
    )
    middle = F.min(F.when((F.col("price") > 0) & (2 * F.col("upto") >= F.col("n_positive")), F.col("price")))
    judged = upto.withColumn("middle", middle.over(product)).withColumn(
        "kept", (F.col("price") > 0) & (F.col("price") <= most * F.col("middle"))
    )
    kept = F.when(F.col("kept"), F.col("price"))
    return judged.groupBy("product_id").agg(
        F.min(kept).alias("pmin"),
        F.percentile(kept, F.lit(0.5), F.col("n")).alias("pmed"),
        F.max(kept).alias("pmax"),
        F.sum(F.when(F.col("kept"), 0).otherwise(F.col("n"))).alias("n_ignored"),
        F.sum(F.when(F.col("kept"), F.col("n")).otherwise(0)).alias("n_kept"),
    )


def guardrails(products: DataFrame, bounds: DataFrame) -> DataFrame:
    """Each product with its observed price range and the allowed band for a new price.

    Further columns of ``bounds`` are kept at the end.
    """
    further = [c for c in bounds.columns if c not in ("product_id", "pmin", "pmed", "pmax")]
    low = F.when(F.col("pmin").isNotNull(), F.greatest(F.lit(FLOOR_PRICE), F.lit(LOWER_FACTOR) * F.col("pmin")))
    high = F.when(F.col("pmin").isNotNull(), F.lit(UPPER_FACTOR) * F.col("pmax"))
    return (
        clean_products(products)
        .join(bounds, "product_id", "left")
        .select(
            "product_id", "brand", "flavour", "volume_g", "packsize", "pmin", "pmed", "pmax",
            low.alias("low"), high.alias("high"), *further,
        )
        .withColumn("crossed", F.when(F.col("low").isNotNull(), F.col("low") > F.col("high")))
    )


def with_base_units(products: DataFrame, model: DemandModel) -> DataFrame:
    """Add a, the model's prediction at price 0 from the product's own attributes, as ``base_units``."""
    return predicted(products, as_table(products.sparkSession, model), "base_units")


def peak_price(model: DemandModel) -> Column:
    """-a / (2b) from ``base_units`` when the slope is negative, else null (revenue has no peak)."""
    b = model.price_slope
    if b is None or not b < 0:
        return F.lit(None).cast("double")
    return -F.col("base_units") / F.lit(2.0 * b)


def recommend(guarded: DataFrame, model: DemandModel) -> DataFrame:
    """Unrounded recommendation per product from the guardrail table and the model."""
    b = model.price_slope
    b = 0.0 if b is None else b
    a = F.col("base_units")
    no_price = F.col("pmin").isNull()
    if b < 0:
        peak = peak_price(model)
        raised = F.greatest(peak, F.col("low"))
        price = F.when(~no_price, F.least(raised, F.col("high")))
        rule = (
            F.when(no_price, "no_price")
            .when(raised > F.col("high"), "upper")
            .when(peak < F.col("low"), "lower")
            .otherwise("interior")
        )
    else:
        price = F.when(~no_price, F.col("pmed"))
        rule = F.when(no_price, "no_price").otherwise("median")
    units = a + F.lit(b) * F.coalesce(F.col("optimal_price"), F.lit(0.0))
    revenue = F.greatest(F.lit(0.0), F.coalesce(F.col("optimal_price"), F.lit(0.0))) * F.greatest(
        F.lit(0.0), F.col("pred_units")
    )
    return (
        with_base_units(guarded, model)
        .withColumn("price_slope", F.lit(b))
        .withColumn("optimal_price", price)
        .withColumn("price_rule", rule)
        .withColumn("pred_units", units)
        .withColumn("pred_revenue", revenue)
    )


def recommendations(products: DataFrame, sales: DataFrame, model: DemandModel) -> DataFrame:
    """Unrounded recommendations for every product row, with its bounds and rule."""
    return recommend(guardrails(products, price_bounds(sales)), model)


def round_prices(recs: DataFrame, further: tuple[str, ...] = ()) -> DataFrame:
    """The published recommendation table: rounded last, half to even; ``further`` columns follow."""
    return recs.select(
        *[
            round_half_even(c, PRICE_DECIMALS[c]).alias(c) if c in PRICE_DECIMALS else F.col(c)
            for c in (*PRICE_COLUMNS, *further)
        ]
    )


def price_changes(products: DataFrame, old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Products whose rounded price differs between two recommendation tables.

    Without an old table no product had a price. A missing price differs from any other.
    """
    if old is None:
        before = products.select("product_id", F.lit(None).cast("double").alias("old_price"), F.lit("no_price").alias("old_rule"))
    else:
        before = old.select("product_id", F.col("optimal_price").alias("old_price"), F.col("price_rule").alias("old_rule"))
    after = new.select("product_id", F.col("optimal_price").alias("new_price"), F.col("price_rule").alias("new_rule"))
    change = F.try_divide(100 * (F.col("new_price") - F.col("old_price")), F.col("old_price"))
    return (
        before.join(after, "product_id")
        .where(~F.col("old_price").eqNullSafe(F.col("new_price")))
        .select("product_id", "old_price", "new_price", "old_rule", "new_rule", change.alias("change_pct"))
    )


def past_price_cuts(sales: DataFrame, model: DemandModel) -> DataFrame:
    """Per product, mean units and revenue of sales at a cut and at a regular price, and the change
    in units that the model predicts between their mean prices.

    Products without sales of both kinds are left out. Sales are summed per (product, price) before
    they meet the product's median, so a hot product's rows are never in one task.
    """
    priced = sales.select("product_id", nan_to_null("price").alias("price"), "units")
    per_price = priced.where("product_id is not null and price is not null").groupBy("product_id", "price").agg(
        F.count(F.lit(1)).alias("n"), F.sum("units").alias("units")
    )
    median = F.percentile(F.col("price"), F.lit(0.5), F.col("n")).over(Window.partitionBy("product_id"))
    price = F.col("price")
    cut_limit, regular_limit = (share * F.col("pmed") + PRICE_TOLERANCE for share in (CUT_SHARE, REGULAR_SHARE))
    is_cut = (price > PRICE_TOLERANCE) & (price <= cut_limit)
    is_regular = (price > cut_limit) & (price <= regular_limit)
    sums = []
    for kind, chosen in (("regular", is_regular), ("cut", is_cut)):
        sums += [
            F.coalesce(F.sum(F.when(chosen, F.col("n"))), F.lit(0)).alias(f"n_{kind}"),
            F.sum(F.when(chosen, F.col("units"))).alias(f"{kind}_units"),
            F.sum(F.when(chosen, price * F.col("units"))).alias(f"{kind}_revenue"),
            F.sum(F.when(chosen, price * F.col("n"))).alias(f"{kind}_prices"),
        ]
    per_product = per_price.withColumn("pmed", median).where("pmed > 0").groupBy("product_id").agg(*sums)

    def mean(kind: str, what: str) -> Column:
        return F.col(f"{kind}_{what}") / F.col(f"n_{kind}")

    change = F.lit(model.price_slope).cast("double") * (mean("cut", "prices") - mean("regular", "prices"))
    return per_product.where("n_regular > 0 and n_cut > 0").select(
        "product_id", "n_regular", "n_cut",
        *[mean(kind, what).alias(f"{kind}_{what}") for what in ("units", "revenue") for kind in ("regular", "cut")],
        change.alias("predicted_change"),
    )


def top_opportunities(prices: DataFrame, k: int | None = 10) -> DataFrame:
    """The k products with the highest rounded predicted revenue; ties by product_id.

    The sort and limit plan as a distributed top-k; only k rows are ranked afterwards.
    """
    order = [F.col("pred_revenue").desc(), F.col("product_id").asc()]
    top = prices.orderBy(*order)
    if k is not None:
        top = top.limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *PRICE_COLUMNS)


WITHIN_COLUMNS = (
    "product_id", "brand", "brand_slope", "base_units", "optimal_price", "pred_units", "pred_revenue", "price_rule",
)
WITHIN_DECIMALS = {"brand_slope": 6, "base_units": 2, "optimal_price": 2, "pred_units": 1, "pred_revenue": 2}


def within_brand_prices(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Recommended prices from each brand's within-product slope instead of the pooled one.

    The pooled slope is dominated by price differences between products; this variant
    uses b = the brand's slope from its products' own price changes (see
    grouping.brand_price_response) and gives each product the demand line through its own
    mean price and mean units: a = mean units - b * mean price. The price rule is the one
    of the pooled recommendation: with b < 0 the revenue peak -a / (2b) clipped to the
    same guardrails (upper bound winning), otherwise the median observed price; a product
    with a null brand or a brand whose products never changed price keeps its median.
    Rounded last, half to even, like the pooled table.

    Per-product sums are one aggregation with map-side combining, checkpointed to the
    shared checkpoint folder: the brand slopes and the product means both read that
    product-sized table, so sales are aggregated once for them (and once more for the
    price bounds). Brands and products then meet the product master as tables of one row
    per brand or product.
    """
    from curdle.operators.grouping import brand_within_sums, product_price_sums, within_slope
    from curdle.storage import with_checkpoint_dir

    with_checkpoint_dir(sales.sparkSession)
    sums = product_price_sums(sales).checkpoint()
    slopes = brand_within_sums(sums, products).select("brand", within_slope().alias("brand_slope"))
    means = sums.select(
        "product_id",
        (F.col("sum_price") / F.col("n")).alias("mean_price"),
        (F.col("sum_units") / F.col("n")).alias("mean_units"),
    )
    guarded = guardrails(products, price_bounds(sales)).join(means, "product_id", "left").join(slopes, "brand", "left")
    b = F.coalesce(F.col("brand_slope"), F.lit(0.0))
    a = F.col("mean_units") - b * F.col("mean_price")
    no_price = F.col("pmin").isNull()
    falling = b < 0
    # null for a zero slope, even if Spark evaluates it outside the branch that needs it
    peak = F.try_divide(-F.col("base_units"), F.lit(2.0) * b)
    raised = F.greatest(peak, F.col("low"))
    price = F.when(no_price, F.lit(None).cast("double")).when(falling, F.least(raised, F.col("high"))).otherwise(F.col("pmed"))
    rule = (
        F.when(no_price, "no_price")
        .when(~falling, "median")
        .when(raised > F.col("high"), "upper")
        .when(peak < F.col("low"), "lower")
        .otherwise("interior")
    )
    units = F.col("base_units") + b * F.coalesce(F.col("optimal_price"), F.lit(0.0))
    revenue = F.greatest(F.lit(0.0), F.coalesce(F.col("optimal_price"), F.lit(0.0))) * F.greatest(
        F.lit(0.0), F.col("pred_units")
    )
    recs = (
        guarded.withColumn("base_units", a)
        .withColumn("optimal_price", price)
        .withColumn("price_rule", rule)
        .withColumn("pred_units", units)
        .withColumn("pred_revenue", revenue)
    )
    return recs.select(
        *[
            round_half_even(c, WITHIN_DECIMALS[c]).alias(c) if c in WITHIN_DECIMALS else F.col(c)
            for c in WITHIN_COLUMNS
        ]
    )
