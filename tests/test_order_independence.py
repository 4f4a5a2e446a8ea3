"""Statement results do not depend on row order or partitioning of the lines."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from oracle import norm
from pyspark.sql import functions as F

from balancete.operators import quality
from balancete.operators import statements as ops
from balancete.sources import tables

JOBS = {
    "tidy_panel": ops.tidy_panel,
    "account_dictionary": ops.account_dictionary,
    "company_dictionary": ops.company_dictionary,
    "top_companies_by_account": ops.top_companies_by_account,
    "exact_duplicate_lines": quality.exact_duplicate_lines,
    "company_history": ops.company_history,
}


def _rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def baseline(spark, odd_dir):
    lines = tables.filing_lines(spark, odd_dir)
    return lines, {name: _rows(job(lines)) for name, job in JOBS.items()}


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(min_value=0, max_value=10_000), st.integers(min_value=1, max_value=13))
def test_shuffled_lines_give_the_same_results(spark, baseline, seed, parts):
    lines, want = baseline
    shuffled = lines.orderBy(F.rand(seed)).repartition(parts)
    for name, job in JOBS.items():
        assert _rows(job(shuffled)) == want[name], name
