"""Profiles taken from sales and products apart equal those of the joined fact table."""

import pytest

from curdle.operators import profiling
from curdle.plans import profile
from curdle.plans.analysis import fact_table
from tests.compare import rows_match

JOBS = ["column_info", "null_counts", "distinct_counts", "classify_columns", "role_counts", "category_summary", "numeric_summary", "histogram", "correlation_matrix"]


@pytest.mark.parametrize("name", JOBS)
def test_profile_equals_that_of_the_joined_table(spark, odd_dir, name):
    fact = fact_table(spark, odd_dir)
    found, want = getattr(profile, name)(spark, odd_dir), getattr(profiling, name)(fact)
    assert found.schema.simpleString() == want.schema.simpleString()
    ok, message = rows_match(found.collect(), want.collect(), rel=1e-9, abs_=1e-9)
    assert ok, message


def test_approximate_profiles_are_near_the_exact_ones(spark, odd_dir):
    exact, near = ({row.column_name: row for row in job(spark, odd_dir).collect()} for job in (profile.numeric_summary, profile.approx_numeric_summary))
    assert exact.keys() == near.keys()
    for name, row in exact.items():
        assert near[name]["count"] == row["count"] and row.p40 <= near[name].p50 <= row.p60
    exact, near = ({row.column_name: row.n_distinct for row in job(spark, odd_dir).collect()} for job in (profile.distinct_counts, profile.approx_distinct_counts))
    assert all(near[name] == n if n < 100 else near[name] == pytest.approx(n, rel=0.05) for name, n in exact.items())
