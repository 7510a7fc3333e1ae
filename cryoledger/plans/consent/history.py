"""Biorepository consent history for each patient.

Conflicting entries with the same timestamp resolve to the minimum label. ``Yes`` sorts after every
other label, so it applies only if all of those entries are ``Yes``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.operators.periods import build_validity_periods
from cryoledger.plans.bank import Biobank


def _select_consent_responses(consent_entries: DataFrame) -> DataFrame:
    columns = ("pid", "initial_visit", "consent_to_biorepository AS consent")
    return consent_entries.selectExpr(*columns).dropna()


def consent_periods(consent_entries: DataFrame) -> DataFrame:
    """Return ``(pid, valid_from, valid_to, consent)`` periods; ``valid_to`` is null if current."""
    consent_per_visit = (
        _select_consent_responses(consent_entries)
        .groupBy("pid", "initial_visit")
        .agg(F.min("consent").alias("consent"))
    )
    return build_validity_periods(consent_per_visit, "pid", "initial_visit", "consent")


def consenting_patients(consent_entries: DataFrame) -> DataFrame:
    """Return the pids whose current consent is ``Yes``, without building the full history."""
    return (
        _select_consent_responses(consent_entries)
        .groupBy("pid")
        .agg(
            F.expr("max(initial_visit) FILTER (WHERE consent = 'Yes') AS last_yes"),
            F.expr("max(initial_visit) FILTER (WHERE consent <> 'Yes') AS last_other"),
        )
        .filter("last_other IS NULL OR last_yes > last_other")
        .select("pid")
    )


def consent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the consent log into validity periods without gaps or overlaps."""
    return consent_periods(Biobank(spark, data_dir).consent_entries())
