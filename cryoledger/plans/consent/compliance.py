"""Compliance checks for blood draws and tubes held without recorded consent."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cryoledger.operators.joins import balanced_join
from cryoledger.operators.projection import union_by_name
from cryoledger.plans.bank import Biobank
from cryoledger.plans.consent.history import consent_periods


def find_unconsented_draws(draws: DataFrame, consent_entries: DataFrame) -> DataFrame:
    """Return the draws that lack blood consent as of their collection date.

    Consent requires that all entries from the latest visit day on or before the draw are ``Yes``.
    The as-of join runs on a timeline with one row per patient and day, and only non-compliant
    days are joined back to the draws.
    """
    dated_draws = draws.filter("pid IS NOT NULL").selectExpr(
        "pid", "sp_id", "collection_date", "proc_type", "date(collection_date) AS day"
    )
    entries = consent_entries.selectExpr(
        "pid", "date(initial_visit) AS day", "consent_to_blood <=> 'Yes' AS agreed"
    )
    timeline = (
        union_by_name([entries, dated_draws.selectExpr("pid", "day", "true AS drawn")])
        .groupBy("pid", "day")
        .agg(F.bool_and("agreed").alias("agreed"), F.bool_or("drawn").alias("drawn"))
    )
    patient_window = Window.partitionBy("pid")
    # Undated entries count toward the patient being in the log but never take effect.
    dated_entry = F.expr(
        "IF(agreed IS NOT NULL AND day IS NOT NULL, struct(day, agreed), NULL)"
    )
    unconsented_days = (
        timeline.withColumns(
            {
                "in_force": F.max(dated_entry).over(patient_window.orderBy("day")),
                "entries": F.count("agreed").over(patient_window),
            }
        )
        .filter("drawn AND in_force.agreed IS NOT TRUE")
        .selectExpr(
            "pid",
            "day",
            "in_force.day AS entry_day",
            """CASE WHEN entries = 0 THEN 'not_in_log'
                    WHEN in_force IS NULL THEN 'no_earlier_entry'
                    ELSE 'not_yes' END AS reason""",
        )
    )
    return balanced_join(
        dated_draws, unconsented_days, ["pid", "day"], few_on_right=True
    ).drop("day")


def find_unconsented_tubes(
    available_aliquots: DataFrame, consent_entries: DataFrame
) -> DataFrame:
    """Return available tubes whose donor withdrew, never consented or has no consent record."""
    consent_status = (
        consent_periods(consent_entries)
        .groupBy("pid")
        .agg(
            F.max_by("consent", "valid_from").alias("consent"),
            F.max("valid_from").alias("consent_since"),
            F.expr(
                "IF(bool_or(consent = 'Yes'), 'withdrawn', 'never_consented') AS reason"
            ),
        )
    )
    tubes = available_aliquots.select("box", "box_position", "pid", "specimen_id")
    return (
        balanced_join(tubes, consent_status, ["pid"], "left", few_on_right=True)
        .filter("consent IS DISTINCT FROM 'Yes'")
        .selectExpr(
            *tubes.columns,
            "consent",
            "consent_since",
            "coalesce(reason, 'no_record') AS reason"
        )
    )


def draws_without_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the draws taken while the patient's blood consent was not recorded as ``Yes``."""
    bank = Biobank(spark, data_dir)
    return find_unconsented_draws(bank.draws(), bank.consent_entries())


def aliquots_without_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tubes in the freezer whose donor has no current biorepository consent."""
    bank = Biobank(spark, data_dir)
    return find_unconsented_tubes(bank.available_aliquots(), bank.consent_entries())
