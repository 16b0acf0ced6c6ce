"""Jobs of the demand and pricing analysis over a folder of Parquet tables.

``folder`` holds products.parquet and sales_history.parquet. Each function returns a lazy
DataFrame; jobs that need the fitted model run its single aggregation pass first (its
result is sized by the number of brand and flavour levels, not by the data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curdle.operators import features, grouping, pricing, scenarios, substitution
from curdle.operators.fact import FACT_COLUMNS, FACT_SQL, clean_products, clean_sales, enrich_sales
from curdle.operators.model import fit_demand as fit_model
from curdle.operators.model import collect_moments, fit_full_and_baseline, solve
from curdle.operators.rollout import rollout_plan
from curdle.operators.scoring import as_table, predicted, slope_confidence
from curdle.sources.tables import read_products, read_sales
from curdle.storage import run_dir

#: When prices were last reviewed: price_list_changes compares with the sales known by then.
LAST_REVIEW = "2024-10-01 00:00:00"


def fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Sales left-joined to products with cleaned values and revenue (lazy)."""
    return enrich_sales(read_sales(spark, folder), read_products(spark, folder))


def build_fact(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the fact table as Parquet and return it read back from storage."""
    path = out or run_dir(spark, "fact")
    fact_table(spark, folder).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# -- grouped statistics ---------------------------------------------------------------

def brand_stats(spark: SparkSession, folder: str) -> DataFrame:
    return grouping.group_stats(fact_table(spark, folder), "brand")


def flavour_stats(spark: SparkSession, folder: str) -> DataFrame:
    return grouping.group_stats(fact_table(spark, folder), "flavour")


def volume_stats(spark: SparkSession, folder: str) -> DataFrame:
    return grouping.group_stats(fact_table(spark, folder), "volume_g")


def packsize_stats(spark: SparkSession, folder: str) -> DataFrame:
    return grouping.group_stats(fact_table(spark, folder), "packsize")


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every product sold with its attributes, for pricing without a product table.

    Sales are reduced to their products before the join, so a hot product sends one row per task.
    """
    sold = read_sales(spark, folder).where("product_id is not null").select("product_id").distinct()
    return sold.join(clean_products(read_products(spark, folder)), "product_id", "left").distinct()


def price_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.price_bounds(read_sales(spark, folder))


def approx_price_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.approx_price_bounds(read_sales(spark, folder))


def group_performance(spark: SparkSession, folder: str) -> DataFrame:
    return grouping.group_performance(fact_table(spark, folder))


def performance_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    cut = scenarios.brand_cutoffs(fact_table(spark, folder), [scenarios.WEAK_QUANTILE])
    return cut.agg(F.max(F.col("c")[0]).alias("cutoff"))


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Observed revenue; it needs no product attribute, so sales are read alone."""
    revenue = (F.col("price") * F.col("units")).alias("revenue")
    return grouping.total_revenue(clean_sales(read_sales(spark, folder)).select(revenue))


def brand_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return grouping.brand_revenue(fact_table(spark, folder))


def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each brand's yearly revenue change split into price, volume and other effects."""
    return grouping.revenue_change_drivers(read_sales(spark, folder), read_products(spark, folder))


def product_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return grouping.product_sales_summary(read_sales(spark, folder))


def per_product_demand_lines(spark: SparkSession, folder: str) -> DataFrame:
    return grouping.per_product_demand_lines(read_sales(spark, folder))


def brand_price_response(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand, how units move with a product's own price changes, and the elasticity."""
    return grouping.brand_price_response(read_sales(spark, folder), read_products(spark, folder))


# -- model ------------------------------------------------------------------------------

def fit_demand(spark: SparkSession, folder: str) -> DataFrame:
    return fit_model(fact_table(spark, folder)).terms_frame(spark)


def fit_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return fit_model(fact_table(spark, folder), exclude=("price",)).terms_frame(spark)


def r_squared(spark: SparkSession, folder: str) -> DataFrame:
    model = fit_model(fact_table(spark, folder))
    return spark.createDataFrame([(model.r2,)], "r2 double")


def price_explanatory_power(spark: SparkSession, folder: str) -> DataFrame:
    full, base = fit_full_and_baseline(fact_table(spark, folder))
    gain = None if full.r2 is None or base.r2 is None else full.r2 - base.r2
    return spark.createDataFrame([(full.r2, base.r2, gain)], "r2_full double, r2_base double, r2_gain double")


def predict_units(spark: SparkSession, folder: str) -> DataFrame:
    fact = fact_table(spark, folder)
    model = as_table(spark, fit_model(fact))
    return predicted(fact, model, price=F.col("price")).select(*FACT_COLUMNS, "pred_units")


def price_slope_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """How sure the pooled price slope is, since its sign and size decide every recommended price."""
    moments = collect_moments(fact_table(spark, folder))
    return slope_confidence(read_sales(spark, folder), read_products(spark, folder), moments)


def negative_fitted_rows(spark: SparkSession, folder: str) -> DataFrame:
    fact = fact_table(spark, folder)
    scored = predicted(fact, as_table(spark, fit_model(fact)), price=F.col("price"))
    return scored.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("pred_units") < 0).alias("n_negative")
    )


# -- pricing ----------------------------------------------------------------------------

def _recommendations(spark: SparkSession, folder: str) -> DataFrame:
    sales = read_sales(spark, folder)
    products = read_products(spark, folder)
    model = fit_model(enrich_sales(sales, products))
    return pricing.recommendations(products, sales, model)


def optimal_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: every product's recommended price, predicted units and revenue."""
    return pricing.round_prices(_recommendations(spark, folder))


def optimal_prices_within_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Every product's recommended price under its brand's within-product price slope."""
    return pricing.within_brand_prices(read_products(spark, folder), read_sales(spark, folder))


def _trimmed_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    sales = read_sales(spark, folder)
    products = read_products(spark, folder)
    model = fit_model(enrich_sales(sales, products))
    return pricing.recommend(pricing.guardrails(products, pricing.trimmed_price_bounds(sales)), model)


def optimal_prices_trimmed_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """optimal_prices within guardrails that mistyped and non-positive prices cannot move."""
    recs = _trimmed_recommendations(spark, folder)
    return pricing.round_prices(recs.fillna(0, ["n_ignored"]), ("n_ignored",))


def price_rollout_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Which recommended price changes to make first, by predicted revenue gain."""
    return rollout_plan(_trimmed_recommendations(spark, folder))


def optimal_prices_without_product_table(spark: SparkSession, folder: str) -> DataFrame:
    """optimal_prices for the products found in the enriched sales, known to the product table or not."""
    model = fit_model(fact_table(spark, folder))
    recs = pricing.recommendations(product_catalog(spark, folder), read_sales(spark, folder), model)
    return pricing.round_prices(recs)


def price_list_changes(spark: SparkSession, folder: str, review: str = LAST_REVIEW) -> DataFrame:
    """Products whose recommended price has changed through the sales that arrived since a review."""
    sales = read_sales(spark, folder)
    products = read_products(spark, folder)
    earlier = sales.where(F.col("loaded_at") < F.lit(review).cast(sales.schema["loaded_at"].dataType))

    def prices(known: DataFrame) -> DataFrame:
        model = fit_model(enrich_sales(known, products))
        return pricing.round_prices(pricing.recommendations(products, known, model))

    return pricing.price_changes(products, None if earlier.isEmpty() else prices(earlier), prices(sales))


def past_price_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """What past price cuts did to each product's sales, beside what the demand model predicts."""
    return pricing.past_price_cuts(read_sales(spark, folder), fit_model(fact_table(spark, folder)))


def top_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.top_opportunities(optimal_prices(spark, folder), 10)


def price_guardrails(spark: SparkSession, folder: str) -> DataFrame:
    sales = read_sales(spark, folder)
    return pricing.guardrails(read_products(spark, folder), pricing.price_bounds(sales))


def base_demand(spark: SparkSession, folder: str) -> DataFrame:
    sales = read_sales(spark, folder)
    products = read_products(spark, folder)
    model = fit_model(enrich_sales(sales, products))
    return pricing.with_base_units(clean_products(products), model).select("product_id", "base_units")


def unconstrained_prices(spark: SparkSession, folder: str) -> DataFrame:
    sales = read_sales(spark, folder)
    products = read_products(spark, folder)
    model = fit_model(enrich_sales(sales, products))
    slope = model.price_slope
    return pricing.with_base_units(clean_products(products), model).select(
        "product_id",
        "base_units",
        F.lit(slope).cast("double").alias("price_slope"),
        pricing.peak_price(model).alias("peak_price"),
    )


def price_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    recs = _recommendations(spark, folder)
    return recs.groupBy("price_rule").agg(F.count(F.lit(1)).alias("n_products"))


def price_uplift_by_product(spark: SparkSession, folder: str) -> DataFrame:
    sales = read_sales(spark, folder)
    products = read_products(spark, folder)
    model = fit_model(enrich_sales(sales, products))
    recs = pricing.recommendations(products, sales, model)
    observed = (
        clean_sales(sales)
        .select("product_id", (F.col("price") * F.col("units")).alias("revenue"))
        .where(F.col("revenue").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n_sales"), F.avg("revenue").alias("mean_revenue"))
    )
    return recs.join(observed, "product_id").select(
        "product_id", "n_sales", "mean_revenue", "optimal_price", "pred_revenue",
        (F.col("pred_revenue") - F.col("mean_revenue")).alias("uplift"),
    )


def brand_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    recs = _recommendations(spark, folder)
    return (
        recs.where(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(
            F.count(F.lit(1)).alias("n_products"),
            F.count_if(F.col("price_rule") != "no_price").alias("n_priced"),
            F.avg("optimal_price").alias("mean_price"),
            F.sum("pred_revenue").alias("total_pred_revenue"),
        )
    )


# -- what-if ----------------------------------------------------------------------------

def promo_revenue(spark: SparkSession, folder: str) -> DataFrame:
    fact = fact_table(spark, folder)
    moments = collect_moments(fact)
    return scenarios.promo_revenue(fact, solve(moments), moments=moments)


def promo_revenue_sweep(spark: SparkSession, folder: str) -> DataFrame:
    fact = fact_table(spark, folder)
    moments = collect_moments(fact)
    return scenarios.promo_revenue_sweep(fact, solve(moments), moments=moments)


def promo_revenue_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    fact = fact_table(spark, folder)
    moments = collect_moments(fact)
    return scenarios.promo_revenue_by_brand(fact, solve(moments), moments=moments)


def low_performers(spark: SparkSession, folder: str) -> DataFrame:
    return scenarios.low_performers(fact_table(spark, folder))


def delist_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return scenarios.delist_revenue(fact_table(spark, folder))


def fact_without_weak_brands(spark: SparkSession, folder: str) -> DataFrame:
    return scenarios.fact_without_weak_brands(fact_table(spark, folder)).select(*FACT_COLUMNS)


def delist_break_even(spark: SparkSession, folder: str) -> DataFrame:
    """The share of each weak brand's buyers who must switch for its delisting to pay."""
    return scenarios.delist_break_even(read_sales(spark, folder), read_products(spark, folder))


def substitution_effect(spark: SparkSession, folder: str) -> DataFrame:
    """How units follow a product's own price and the prices of comparable products."""
    return substitution.substitution_effect(read_sales(spark, folder), read_products(spark, folder))


def delist_cutoff_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return scenarios.delist_cutoff_sweep(fact_table(spark, folder))


def compare_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    fact = fact_table(spark, folder)
    moments = collect_moments(fact)
    return scenarios.compare_scenarios(fact, solve(moments), moments=moments)


# -- features and the iterative fit -------------------------------------------------------

def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    return features.one_hot(fact_table(spark, folder))


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact row's key and features, in the layout learned from the fact table."""
    fact = fact_table(spark, folder)
    return features.encode(fact, features.layout(fact), keep=("product_id", "date", "units"))


def align_design(spark: SparkSession, folder: str) -> DataFrame:
    """Every product row encoded in the layout learned from the fact table."""
    layout = features.layout(fact_table(spark, folder))
    return features.encode(read_products(spark, folder), layout, keep=("product_id",))


def fit_demand_iterative(spark: SparkSession, folder: str) -> DataFrame:
    from curdle.operators.iterative import fit_iterative

    res = fit_iterative(fact_table(spark, folder))
    return spark.createDataFrame(
        [(res["price_slope"], res["r2"], res["iterations"])], "price_slope double, r2 double, iterations int"
    )


# -- reference SQL (DuckDB, over views products and sales_history) -------------------------


def _stats_sql(key: str) -> str:
    r = "round_even({} * 10, 0) / 10 + 0.0"
    return FACT_SQL + f"""
SELECT {key}, {r.format('avg(units)')} AS mean_units, {r.format('stddev_samp(units)')} AS std_units,
       {r.format('min(units)')} AS min_units, {r.format('max(units)')} AS max_units, count(units) AS n_units
FROM fact WHERE {key} IS NOT NULL GROUP BY {key}
"""


BRAND_STATS_SQL = _stats_sql("brand")
FLAVOUR_STATS_SQL = _stats_sql("flavour")
VOLUME_STATS_SQL = _stats_sql("volume_g")
PACKSIZE_STATS_SQL = _stats_sql("packsize")

BUILD_FACT_SQL = FACT_SQL + """
SELECT product_id, price, units, date, brand, flavour, volume_g, packsize, revenue FROM fact
"""

PRODUCT_CATALOG_SQL = FACT_SQL + """
SELECT DISTINCT product_id, brand, flavour, volume_g, packsize FROM fact WHERE product_id IS NOT NULL
"""

PRICE_BOUNDS_SQL = """
SELECT product_id, min(p) AS pmin, quantile_cont(p, 0.5) AS pmed, max(p) AS pmax
FROM (SELECT product_id, CASE WHEN NOT isnan(price) THEN price END AS p FROM sales_history) t
WHERE product_id IS NOT NULL GROUP BY product_id
"""

GROUP_PERFORMANCE_SQL = FACT_SQL + """
SELECT brand, avg(units) AS mean_units FROM fact WHERE brand IS NOT NULL GROUP BY brand
"""

_WEAK_SQL = FACT_SQL + """
, perf AS (SELECT brand, avg(units) AS mean_units FROM fact WHERE brand IS NOT NULL GROUP BY brand)
, cut AS (SELECT quantile_cont(mean_units, {q}) AS cutoff FROM perf)
, weak AS (SELECT perf.brand, perf.mean_units, cut.cutoff FROM perf, cut WHERE perf.mean_units <= cut.cutoff)
"""

PERFORMANCE_CUTOFF_SQL = _WEAK_SQL.replace("{q}", "0.1") + "SELECT cutoff FROM cut"

TOTAL_REVENUE_SQL = FACT_SQL + "SELECT coalesce(sum(revenue), 0.0) AS revenue FROM fact"

LOW_PERFORMERS_SQL = _WEAK_SQL.replace("{q}", "0.1") + "SELECT brand, mean_units, cutoff FROM weak"

DELIST_REVENUE_SQL = _WEAK_SQL.replace("{q}", "0.1") + """
SELECT (SELECT count(*) FROM weak) AS n_delisted,
       coalesce(sum(revenue), 0.0) AS revenue
FROM fact WHERE brand IS NULL OR brand NOT IN (SELECT brand FROM weak)
"""

FACT_WITHOUT_WEAK_BRANDS_SQL = _WEAK_SQL.replace("{q}", "0.1") + """
SELECT product_id, price, units, date, brand, flavour, volume_g, packsize, revenue
FROM fact WHERE brand IS NULL OR brand NOT IN (SELECT brand FROM weak)
"""

DELIST_BREAK_EVEN_SQL = _WEAK_SQL.replace("{q}", "0.1") + """
, earning AS (SELECT fact.*, weak.brand IS NOT NULL AS is_weak FROM fact LEFT JOIN weak ON fact.brand = weak.brand
              WHERE revenue IS NOT NULL)
, subs AS (SELECT volume_g, packsize, CASE WHEN sum(units) > 0 THEN sum(revenue) / sum(units) END AS per_unit
           FROM earning WHERE NOT is_weak GROUP BY volume_g, packsize)
, lost AS (SELECT e.brand, sum(e.units) AS lost_units, sum(e.revenue) AS lost_revenue,
                  sum(e.units * coalesce(subs.per_unit, 0)) AS switch_revenue
           FROM earning e LEFT JOIN subs ON e.volume_g = subs.volume_g AND e.packsize = subs.packsize
           WHERE is_weak GROUP BY e.brand)
SELECT *, CASE WHEN switch_revenue > 0 THEN 100 * lost_revenue / switch_revenue END AS break_even_pct FROM lost
"""

DELIST_CUTOFF_SWEEP_SQL = FACT_SQL + """
, perf AS (SELECT brand, avg(units) AS mean_units FROM fact WHERE brand IS NOT NULL GROUP BY brand)
, qs AS (SELECT [0.05, 0.10, 0.20, 0.30] AS q)
, cuts AS (SELECT unnest(qs.q) AS q,
                  unnest((SELECT quantile_cont(mean_units, [0.05, 0.10, 0.20, 0.30]) FROM perf)) AS cutoff
           FROM qs)
SELECT cuts.q, cuts.cutoff,
       (SELECT count(*) FROM perf WHERE perf.mean_units <= cuts.cutoff) AS n_delisted,
       (SELECT coalesce(sum(f.revenue), 0.0) FROM fact f LEFT JOIN perf p ON f.brand = p.brand
        WHERE p.mean_units IS NULL OR NOT p.mean_units <= cuts.cutoff) AS revenue
FROM cuts
"""

BRAND_REVENUE_SQL = FACT_SQL + """
SELECT brand, count(*) AS n_rows, sum(units) AS units, coalesce(sum(revenue), 0.0) AS revenue,
       CASE WHEN (SELECT sum(revenue) FROM fact) <> 0
            THEN 100.0 * coalesce(sum(revenue), 0.0) / (SELECT sum(revenue) FROM fact) END AS share_pct
FROM fact WHERE brand IS NOT NULL GROUP BY brand
"""

PRODUCT_SALES_SUMMARY_SQL = FACT_SQL + """
SELECT product_id, count(*) AS n_rows, count(price) AS n_priced, sum(units) AS units,
       coalesce(sum(price * units), 0.0) AS revenue, min(date) AS first_date, max(date) AS last_date
FROM fact WHERE product_id IS NOT NULL GROUP BY product_id
"""

PER_PRODUCT_DEMAND_LINES_SQL = """
SELECT product_id, count(p) AS n_obs,
       CASE WHEN max(p) > min(p) THEN covar_pop(units, p) / var_pop(p) END AS slope,
       CASE WHEN max(p) > min(p) THEN avg(CASE WHEN p IS NOT NULL THEN units END)
            - covar_pop(units, p) / var_pop(p) * avg(p) END AS intercept
FROM (SELECT product_id, units, CASE WHEN NOT isnan(price) THEN price END AS p FROM sales_history) t
WHERE product_id IS NOT NULL GROUP BY product_id
"""

PRICE_GUARDRAILS_SQL = PRICE_BOUNDS_SQL.join(["WITH b AS (", ")"]) + """
SELECT p.product_id, p.brand, p.flavour, CASE WHEN NOT isnan(p.volume_g) THEN p.volume_g END AS volume_g,
       p.packsize, b.pmin, b.pmed, b.pmax,
       CASE WHEN b.pmin IS NOT NULL THEN greatest(0.1, 0.8 * b.pmin) END AS low,
       CASE WHEN b.pmin IS NOT NULL THEN 1.2 * b.pmax END AS high,
       CASE WHEN b.pmin IS NOT NULL THEN greatest(0.1, 0.8 * b.pmin) > 1.2 * b.pmax END AS crossed
FROM products p LEFT JOIN b ON p.product_id = b.product_id
"""


# -- model checks -------------------------------------------------------------------------

def fit_demand_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """The model fitted on the first 80% of sales by arrival and scored on the rest."""
    from curdle.operators.validation import holdout_report

    fact = enrich_sales(read_sales(spark, folder), read_products(spark, folder), keep_arrival=True)
    return holdout_report(fact)


def fit_demand_merged_levels(spark: SparkSession, folder: str) -> DataFrame:
    """The model as stored against the model with brand and flavour spellings merged."""
    from curdle.operators.validation import merged_levels_report

    return merged_levels_report(read_sales(spark, folder), read_products(spark, folder))

BRAND_PRICE_RESPONSE_SQL = """
WITH s AS (
  SELECT product_id, CASE WHEN NOT isnan(price) THEN price END AS p, units
  FROM sales_history WHERE product_id IS NOT NULL
), per AS (
  SELECT product_id, count(p) AS n, var_pop(p) * count(p) AS sxx,
         covar_pop(p, CASE WHEN p IS NOT NULL THEN units END) * count(p) AS sxy,
         sum(p) AS sum_price, sum(CASE WHEN p IS NOT NULL THEN units END) AS sum_units
  FROM s GROUP BY product_id HAVING count(p) > 0
), g AS (
  SELECT pr.brand, count(*) FILTER (WHERE per.sxx > 0) AS n_products, sum(per.n) AS n_obs,
         sum(per.sxx) AS sxx, sum(per.sxy) AS sxy,
         sum(per.sum_price) / sum(per.n) AS mean_price, sum(per.sum_units) / sum(per.n) AS mean_units
  FROM per JOIN products pr ON per.product_id = pr.product_id
  WHERE pr.brand IS NOT NULL GROUP BY pr.brand
)
SELECT brand, n_products, n_obs, CASE WHEN sxx > 0 THEN sxy / sxx END AS within_slope, mean_price, mean_units,
       CASE WHEN sxx > 0 AND mean_units <> 0 THEN sxy / sxx * mean_price / mean_units END AS elasticity
FROM g
"""
