"""Propensity model for patient consent."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.operators.regression import RateModel
from cryoledger.plans.bank import Biobank
from cryoledger.plans.consent.rates import CONSENT_DIMENSIONS


def score_consent_propensity(consent_entries: DataFrame, today: date) -> DataFrame:
    """Predict the ``probability`` of consent for each distinct approach with a recorded response.

    Approaches dated one year before ``today`` or later are flagged ``held_out`` and excluded from
    training, so they can be used to evaluate the model.
    """
    approaches = (
        consent_entries.dropna(subset=["initial_visit", "consent_to_biorepository"])
        .selectExpr(
            "pid",
            "initial_visit",
            *CONSENT_DIMENSIONS,
            "consent_to_biorepository = 'Yes' AS consented"
        )
        .distinct()
        .withColumn(
            "held_out", F.to_date("initial_visit") >= F.add_months(F.lit(today), -12)
        )
    )
    training_data = (
        approaches.filter("NOT held_out")
        .groupBy(CONSENT_DIMENSIONS)
        .agg(F.count("*").alias("trials"), F.count_if("consented").alias("successes"))
    )
    return RateModel(training_data, CONSENT_DIMENSIONS).score(approaches, "probability")


def consent_propensity(
    spark: SparkSession, data_dir: str, *, today: date | None = None
) -> DataFrame:
    """Model consent probability from the clinic, oncologist, staff member and cancer type."""
    today = today or date.today()
    return score_consent_propensity(Biobank(spark, data_dir).consent_entries(), today)
