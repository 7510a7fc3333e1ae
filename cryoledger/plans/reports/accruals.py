"""Cumulative enrolment. An accrual is a dated tracking row with consent to the biorepository."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.operators.projection import union_by_name
from cryoledger.operators.series import cumulative_counts
from cryoledger.plans.bank import Biobank
from cryoledger.protocol import RECENT_ACCRUAL_DAYS
from cryoledger.workspace import run_concurrently

# Maps each enrolment breakdown to its grouping column in the tracking table.
BREAKDOWNS = {"disease": "cancer_type", "clinic": "clinic"}


def select_accruals(tracking: DataFrame) -> DataFrame:
    """Filter to consented rows with an initial visit date and add that visit's ``month_end``."""
    consented = tracking.filter(
        "consent_to_biorepository = 'Yes' AND initial_visit IS NOT NULL"
    )
    return consented.withColumn("month_end", F.last_day("initial_visit"))


def compute_cumulative_accruals(tracking: DataFrame, group_col: str) -> DataFrame:
    """Compute cumulative accruals per ``group_col`` value for every month with any accrual.

    Counts rows rather than distinct patients, so a patient who consented twice is counted twice.
    """
    events = select_accruals(tracking).dropna(subset=group_col)
    return cumulative_counts(events, [group_col], "month_end", "cumulative_accruals")


def filter_recent_months(
    curves: DataFrame, today: date, lookback_days: int = RECENT_ACCRUAL_DAYS
) -> DataFrame:
    """Keep months ending after the lookback window starts. Totals still include earlier months."""
    return curves.filter(F.col("month_end") > today - timedelta(lookback_days))


def pivot_by_month(curves: DataFrame, group_col: str) -> DataFrame:
    """Pivot cumulative accruals to one row per series and one column per month end."""
    return curves.groupBy(group_col).pivot("month_end").max("cumulative_accruals")


def accruals_by_disease(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return cumulative enrolment by month and cancer type, including control donors."""
    return compute_cumulative_accruals(
        Biobank(spark, data_dir, store_dir).snapshot("tracking"), "cancer_type"
    )


def accruals_by_clinic(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return cumulative enrolment by month and clinic."""
    return compute_cumulative_accruals(
        Biobank(spark, data_dir, store_dir).snapshot("tracking"), "clinic"
    )


def accruals_recent(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    today: date | None = None,
) -> DataFrame:
    """Return cumulative enrolment for the last 200 days, by disease and by clinic.

    Also publishes the two meeting tables, pivoted to one column per month, as
    ``recent_accruals_by_disease`` and ``recent_accruals_by_clinic``.
    """
    today = today or date.today()
    bank = Biobank(spark, data_dir, store_dir)
    tracking = bank.snapshot("tracking")
    with bank.store.release() as release:

        def write_breakdown(breakdown: str, group_col: str) -> DataFrame:
            recent = filter_recent_months(
                compute_cumulative_accruals(tracking, group_col), today
            )
            release.write(
                f"recent_accruals_by_{breakdown}", pivot_by_month(recent, group_col)
            )
            series = recent.withColumnRenamed(group_col, "series")
            return series.select(F.lit(breakdown).alias("breakdown"), "*")

        return union_by_name(
            run_concurrently(
                spark, *(partial(write_breakdown, *item) for item in BREAKDOWNS.items())
            )
        )
