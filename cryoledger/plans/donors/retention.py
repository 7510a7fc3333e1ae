"""Blood donor retention by enrolment cohort."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.plans.bank import Biobank
from cryoledger.plans.reports.accruals import select_accruals


def retention_by_quarter(
    consent_entries: DataFrame, draws: DataFrame, today: date
) -> DataFrame:
    """Count each cohort's donors per quarter, from its first-consent quarter to yesterday's."""
    cohort_members = (
        select_accruals(consent_entries)
        .groupBy("pid")
        .agg(F.trunc(F.min("initial_visit"), "quarter").alias("cohort_start"))
    )
    donor_quarters = draws.select(
        "pid", F.trunc("collection_date", "quarter").alias("quarter")
    ).distinct()
    donor_counts = (
        donor_quarters.join(cohort_members, "pid")
        .groupBy("cohort_start", "quarter")
        .count()
    )

    yesterday = F.lit(today - timedelta(days=1))
    quarters = F.sequence("cohort_start", yesterday, F.expr("INTERVAL 3 MONTHS"))
    return (
        cohort_members.filter(F.col("cohort_start") <= yesterday)
        .groupBy("cohort_start")
        .agg(F.count("*").alias("cohort_size"))
        .withColumn("quarter", F.explode(quarters))
        .join(donor_counts, ["cohort_start", "quarter"], "left")
        .selectExpr(
            "cohort_start",
            "int(months_between(quarter, cohort_start) / 3) AS quarters_since",
            "cohort_size",
            "coalesce(count, 0) AS donors",
            "coalesce(count, 0) / cohort_size AS donor_share",
        )
    )


def donor_retention(
    spark: SparkSession, data_dir: str, *, today: date | None = None
) -> DataFrame:
    """Report how many patients in each quarterly enrolment cohort donate blood per quarter."""
    today = today or date.today()
    bank = Biobank(spark, data_dir)
    return retention_by_quarter(bank.consent_entries(), bank.draws(), today)
