"""Tests that jobs match their SQL definitions and handle empty input tables."""

import re

import pytest

from cryoledger.definitions import has_sql_definition, sql_definition
from cryoledger.jobs import JOBS
from cryoledger.plans.research.release import SECRET_ENV_VAR
from cryoledger.workspace import session_settings
from tests.support.jobs import run_job
from tests.support.tables import assert_same_table, run_sql

JOBS_WITH_SQL = [name for name in JOBS if has_sql_definition(name)]

# Matches cross joins, Python UDFs and single-partition windows in a physical plan.
UNSCALABLE_STEP = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|Window .*\n.*\n.*Exchange SinglePartition"
)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_data_with_scalable_plan(
    spark, data_root, written, name
):
    data_dir = str(data_root / "sf0.01")
    result_df = run_job(name, spark, data_dir)
    assert_same_table(result_df, run_sql(data_dir, sql_definition(name)))
    for df in [*written, result_df.select("*")]:
        assert not UNSCALABLE_STEP.search(
            df._jdf.queryExecution().executedPlan().toString()
        )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases_with_non_default_config(
    spark, odd_bank, as_if_large, name
):
    expected = run_sql(odd_bank, sql_definition(name))
    assert expected.num_rows > 0
    config_overrides = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with session_settings(spark, config_overrides):
        assert_same_table(run_job(name, spark, odd_bank), expected)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_bank, monkeypatch, name):
    monkeypatch.setenv(SECRET_ENV_VAR, "made up for this test")
    rows = run_job(name, spark, empty_bank).collect()
    if name == "refresh_all":
        assert [row[1:] for row in rows] == [(0, 0)] * 8
    else:
        assert rows == []
