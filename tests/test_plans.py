"""Physical-plan checks: the core reshaping jobs stay inside the JVM and partition their windows."""

from __future__ import annotations

import pytest

from balancete.plans import linking, statements

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [statements.tidy_panel, statements.current_ratio, statements.company_history,
                                 statements.tidy_statement, linking.sector_taxonomy])
def test_no_python_in_core_jobs(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_sector_windows_are_partitioned(spark, sf_small):
    plan = _plan(linking.sector_taxonomy(spark, sf_small))
    assert "Window" in plan
    assert "SinglePartition" not in plan


def test_flagship_scan_is_pruned_and_filtered(spark, sf_small):
    plan = statements.current_ratio(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ORDEM_EXERC)" in plan or "EqualTo(ORDEM_EXERC" in plan
    assert "source_file" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_ratio_panel_stays_in_the_jvm_with_pruned_scans(spark, sf_small):
    plan = _plan(statements.ratio_panel(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "EqualTo(ORDEM_EXERC" in plan
    schemas = [part.split("\n")[0] for part in plan.split("ReadSchema:")[1:]]
    assert schemas
    for schema in schemas:
        assert not any(col in schema for col in ("source_file", "DS_CONTA", "DENOM_CIA", "received_at")), schema


def test_only_possible_duplicates_are_shuffled_whole(spark, sf_tiny):
    """However many lines repeat, the others must not move with all their columns."""
    limits = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {name: spark.conf.get(name) for name in limits}
    try:
        for name in limits:
            spark.conf.set(name, "-1")
        plan = _plan(statements.exact_duplicate_lines(spark, sf_tiny))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert "SortMergeJoin" not in plan, plan
