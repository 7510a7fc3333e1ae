"""Suggest patients for unmatched schedule lines using fuzzy name matching."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cryoledger.functions.text import normalize_full_name
from cryoledger.operators.joins import balanced_join
from cryoledger.operators.similarity import fuzzy_join
from cryoledger.plans.bank import Biobank
from cryoledger.plans.schedules.prep import NAME_COLUMNS, explode_schedule_lines
from cryoledger.workspace import materialize


def suggest_patients(schedules: DataFrame, consent_entries: DataFrame) -> DataFrame:
    """Return each unmatched line's closest patients by normalized name, within edit distance 2.

    Names are deduplicated before distances are computed, so shared names are not compared again.
    """
    patients = materialize(
        consent_entries.select(*NAME_COLUMNS, "pid")
        .dropna()
        .distinct()
        .withColumn("target", normalize_full_name(*NAME_COLUMNS))
    )
    known_names = patients.select(*NAME_COLUMNS, F.lit(True).alias("known")).distinct()
    unmatched = materialize(
        balanced_join(
            explode_schedule_lines(schedules),
            known_names,
            NAME_COLUMNS,
            "left",
            few_on_right=True,
        )
        .filter("known IS NULL")
        .select(
            "schedule_id", "line_no", normalize_full_name(*NAME_COLUMNS).alias("probe")
        )
    ).filter("probe <> ''")
    best_matches = materialize(
        fuzzy_join(
            unmatched.select("probe").distinct(), patients.select("target").distinct()
        )
        .withColumn("fewest", F.min("edits").over(Window.partitionBy("probe")))
        .filter("edits = fewest")
        .drop("fewest")
    )
    candidates = balanced_join(
        patients.select("target", "pid"), best_matches, ["target"]
    )
    suggestions = candidates.select("probe", "pid", "edits").distinct()
    return balanced_join(unmatched, suggestions, ["probe"]).drop("probe")


def schedule_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest tracked patients for schedule lines with no exact name match."""
    bank = Biobank(spark, data_dir)
    return suggest_patients(bank.table("schedules"), bank.consent_entries())
