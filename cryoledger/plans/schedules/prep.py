"""Build the pre-draw patient summary for each name on a clinic schedule."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.functions.text import split_lines, split_name
from cryoledger.operators.joins import balanced_join
from cryoledger.plans.bank import Biobank
from cryoledger.plans.donors.volumes import summarize_draws
from cryoledger.protocol import NOT_TRACKED

NAME_COLUMNS = ["first_name", "last_name"]


def explode_schedule_lines(schedules: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode schedules into lines numbered from 1, preserving whitespace and blank lines."""
    return schedules.select(
        "schedule_id", *extra_columns, F.posexplode(split_lines("names_raw"))
    ).select(
        "schedule_id", *extra_columns, F.expr("pos + 1L AS line_no"), *split_name("col")
    )


def get_scheduled_visits(schedules: DataFrame, consent_entries: DataFrame) -> DataFrame:
    """Return distinct ``(schedule_id, pid, clinic_date)`` rows for schedules that have a date."""
    names = explode_schedule_lines(
        schedules.filter("clinic_date IS NOT NULL"), "clinic_date"
    )
    patients = consent_entries.select(*NAME_COLUMNS, "pid").distinct()
    matched = balanced_join(names.drop("line_no").distinct(), patients, NAME_COLUMNS)
    return matched.select("schedule_id", "pid", "clinic_date").distinct()


def build_patient_summaries(
    tracking: DataFrame, draws: DataFrame, today: date
) -> DataFrame:
    """Left join each tracking row's name, IDs and consents to the patient's draw summary."""
    entries = tracking.select(
        "pid",
        "mrn",
        *NAME_COLUMNS,
        "cancer_type",
        "consent_to_biorepository",
        "consent_to_blood"
    )
    draw_summaries = summarize_draws(draws, today).drop("other_types")
    return balanced_join(entries, draw_summaries, ["pid"], "left", few_on_right=True)


def prepare_schedules(schedules: DataFrame, summaries: DataFrame) -> DataFrame:
    """Join schedule lines to patient summaries by exact name; mark unmatched lines as not found."""
    matched = balanced_join(
        explode_schedule_lines(schedules), summaries, NAME_COLUMNS, "left"
    )
    consent = F.when(F.isnull("pid"), NOT_TRACKED).otherwise(
        F.col("consent_to_biorepository")
    )
    return matched.withColumn("consent_to_biorepository", consent).select(
        "schedule_id",
        "line_no",
        *NAME_COLUMNS,
        *(name for name in summaries.columns if name not in NAME_COLUMNS)
    )


def parse_schedule_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the pasted schedules into numbered lines with a first and a last name."""
    return explode_schedule_lines(Biobank(spark, data_dir).table("schedules"))


def schedule_prep(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    today: date | None = None
) -> DataFrame:
    """Enrich each scheduled name with IDs, consents, last draw, recent volume and draw counts.

    A line produces multiple rows if patients share its name or a patient has multiple consent
    entries.
    """
    today = today or date.today()
    bank = Biobank(spark, data_dir, store_dir)
    summaries = build_patient_summaries(*bank.snapshots("tracking", "draws"), today)
    return prepare_schedules(bank.table("schedules"), summaries)
