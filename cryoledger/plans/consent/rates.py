"""Consent rates among approached patients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.plans.bank import Biobank

# Consent log columns to break the rates down by.
CONSENT_DIMENSIONS = ["clinic", "cancer_type", "medical_oncologist", "consented_by"]


def consent_rates_by_dimension(consent_entries: DataFrame) -> DataFrame:
    """Compute consent rates by dimension and year. A null year is the total across all years.

    Includes the number of patients who were asked, consented or still need to be re-approached.
    """
    return (
        consent_entries.filter("initial_visit IS NOT NULL")
        .selectExpr(
            "pid",
            "consent_to_biorepository AS answer",
            *CONSENT_DIMENSIONS,
            "explode(array(year(initial_visit), NULL)) AS visit_year",
        )
        .unpivot(
            ["pid", "answer", "visit_year"], CONSENT_DIMENSIONS, "breakdown", "series"
        )
        .filter("series IS NOT NULL")
        .groupBy("breakdown", "series", "visit_year", "pid")
        .agg(
            F.expr("bool_or(answer <=> 'Yes') AS agreed"),
            F.expr("bool_or(answer <=> 'Re-Approach') AS put_off"),
        )
        .groupBy("breakdown", "series", "visit_year")
        .agg(
            F.count("*").alias("asked"),
            F.count_if("agreed").alias("consented"),
            F.expr("count_if(put_off AND NOT agreed) AS to_reapproach"),
        )
        .selectExpr("*", "consented / asked AS consent_rate")
    )


def consent_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare consent rates by clinic, oncologist, staff member and cancer type."""
    return consent_rates_by_dimension(Biobank(spark, data_dir).consent_entries())
