"""Each query against a DuckDB statement of the same result, on two table folders."""

import pytest

from curdle.plans import analysis, profile, quality
from tests.compare import duck, rows_match

PAIRS = {
    "brand_stats": (analysis.brand_stats, analysis.BRAND_STATS_SQL),
    "flavour_stats": (analysis.flavour_stats, analysis.FLAVOUR_STATS_SQL),
    "volume_stats": (analysis.volume_stats, analysis.VOLUME_STATS_SQL),
    "packsize_stats": (analysis.packsize_stats, analysis.PACKSIZE_STATS_SQL),
    "build_fact": (analysis.fact_table, analysis.BUILD_FACT_SQL),
    "product_catalog": (analysis.product_catalog, analysis.PRODUCT_CATALOG_SQL),
    "price_bounds": (analysis.price_bounds, analysis.PRICE_BOUNDS_SQL),
    "group_performance": (analysis.group_performance, analysis.GROUP_PERFORMANCE_SQL),
    "performance_cutoff": (analysis.performance_cutoff, analysis.PERFORMANCE_CUTOFF_SQL),
    "total_revenue": (analysis.total_revenue, analysis.TOTAL_REVENUE_SQL),
    "low_performers": (analysis.low_performers, analysis.LOW_PERFORMERS_SQL),
    "delist_revenue": (analysis.delist_revenue, analysis.DELIST_REVENUE_SQL),
    "fact_without_weak_brands": (analysis.fact_without_weak_brands, analysis.FACT_WITHOUT_WEAK_BRANDS_SQL),
    "delist_break_even": (analysis.delist_break_even, analysis.DELIST_BREAK_EVEN_SQL),
    "delist_cutoff_sweep": (analysis.delist_cutoff_sweep, analysis.DELIST_CUTOFF_SWEEP_SQL),
    "brand_revenue": (analysis.brand_revenue, analysis.BRAND_REVENUE_SQL),
    "product_sales_summary": (analysis.product_sales_summary, analysis.PRODUCT_SALES_SUMMARY_SQL),
    "per_product_demand_lines": (analysis.per_product_demand_lines, analysis.PER_PRODUCT_DEMAND_LINES_SQL),
    "price_guardrails": (analysis.price_guardrails, analysis.PRICE_GUARDRAILS_SQL),
    "brand_price_response": (analysis.brand_price_response, analysis.BRAND_PRICE_RESPONSE_SQL),
    "table_shape": (profile.table_shape, profile.TABLE_SHAPE_SQL),
    "null_counts": (profile.null_counts, profile.NULL_COUNTS_SQL),
    "distinct_counts": (profile.distinct_counts, profile.DISTINCT_COUNTS_SQL),
    "head_rows": (profile.head_rows, profile.HEAD_ROWS_SQL),
    "tail_rows": (profile.tail_rows, profile.TAIL_ROWS_SQL),
    "date_parse_check": (quality.date_parse_check, quality.DATE_PARSE_CHECK_SQL),
    "orphan_sales": (quality.orphan_sales, quality.ORPHAN_SALES_SQL),
    "unsold_products": (quality.unsold_products, quality.UNSOLD_PRODUCTS_SQL),
    "repeated_sales_rows": (quality.repeated_sales_rows, quality.REPEATED_SALES_ROWS_SQL),
    "deduplicate_sales": (quality.deduplicate_sales, quality.DEDUPLICATE_SALES_SQL),
    "sales_quality_report": (quality.sales_quality_report, quality.SALES_QUALITY_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_query_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    job, sql = PAIRS[name]
    got = job(spark, folder)
    cols, want = duck(folder, sql)
    assert [c.lower() for c in got.columns] == [c.lower() for c in cols]
    ok, msg = rows_match(got.collect(), want, rel=1e-9, abs_=1e-6)
    assert ok, msg
