"""Survival analysis of time to metastasis for enrolled patients."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cryoledger.plans.bank import Biobank
from cryoledger.plans.reports.accruals import select_accruals
from cryoledger.protocol import CONTROL


def compute_follow_up(
    consent_entries: DataFrame, findings: DataFrame, today: date
) -> DataFrame:
    """Compute days from enrolment to first finding per patient and cancer type.

    Patients with no finding are censored at ``today``. Those with a finding on or before
    enrolment were never at risk and are excluded.
    """
    enrolled = (
        select_accruals(consent_entries)
        .filter(F.col("cancer_type") != CONTROL)
        .groupBy("pid", "cancer_type")
        .agg(F.min(F.to_date("initial_visit")).alias("entry_day"))
        .filter(F.col("entry_day") <= today)
    )
    findings_to_date = findings.filter(F.col("found_on") <= today)
    first_findings = findings_to_date.groupBy("pid").agg(
        F.min("found_on").alias("found_on")
    )
    return (
        enrolled.join(first_findings, "pid", "left")
        .filter("found_on IS NULL OR found_on > entry_day")
        .select(
            "cancer_type",
            F.datediff(F.coalesce("found_on", F.lit(today)), "entry_day").alias(
                "follow_up_days"
            ),
            F.isnotnull("found_on").alias("is_event"),
        )
    )


def estimate_kaplan_meier(follow_up: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate per cancer type at each follow-up duration.

    Each window partition holds at most one row per day.
    """
    window = Window.partitionBy("cancer_type")
    exit_count = F.expr("events + censored")
    conditional_survival = F.expr("1 - events / at_risk")
    return (
        follow_up.groupBy("cancer_type", "follow_up_days")
        .agg(
            F.expr("count_if(is_event) AS events"),
            F.expr("count_if(NOT is_event) AS censored"),
        )
        .withColumn(
            "at_risk", F.sum(exit_count).over(window.orderBy(F.desc("follow_up_days")))
        )
        .withColumn(
            "free_share",
            F.product(conditional_survival).over(window.orderBy("follow_up_days")),
        )
        .select(
            "cancer_type",
            "follow_up_days",
            "at_risk",
            "events",
            "censored",
            "free_share",
        )
    )


def time_to_metastasis(
    spark: SparkSession, data_dir: str, *, today: date | None = None
) -> DataFrame:
    """Estimate the proportion of patients with no recorded metastasis over time, by cancer type."""
    today = today or date.today()
    bank = Biobank(spark, data_dir)
    return estimate_kaplan_meier(
        compute_follow_up(bank.consent_entries(), bank.table("mets_findings"), today)
    )
