"""Build the clinic worklist, which assigns a staff action to each scheduled patient."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cryoledger.functions.text import normalize_full_name
from cryoledger.operators.joins import balanced_join
from cryoledger.operators.projection import union_by_name
from cryoledger.plans.bank import Biobank
from cryoledger.plans.donors.volumes import summarize_draws
from cryoledger.plans.schedules.prep import NAME_COLUMNS, explode_schedule_lines
from cryoledger.protocol import DONATION_LIMIT_ML, PROCESSING_TYPES
from cryoledger.workspace import materialize

_AGREED, _OPEN, _REFUSED = range(3)
_CONSENT_STRICTNESS = f"""CASE
    WHEN consent_to_biorepository IN ('No', 'No_SeeComment') OR consent_to_blood = 'No'
        THEN {_REFUSED}
    WHEN consent_to_biorepository = 'Yes' AND consent_to_blood = 'Yes' THEN {_AGREED}
    ELSE {_OPEN} END"""


def _with_patients(lines: DataFrame, consent_entries: DataFrame) -> DataFrame:
    """Left join lines to patients by name, flagging names with multiple pids as ``ambiguous``."""
    names = consent_entries.groupBy(NAME_COLUMNS).agg(
        F.expr("min(pid) < max(pid) AS ambiguous")
    )
    flagged_lines = balanced_join(lines, names, NAME_COLUMNS, "left", few_on_right=True)
    patients = consent_entries.select(*NAME_COLUMNS, "pid").distinct()
    return balanced_join(flagged_lines, patients, NAME_COLUMNS, "left", left_like=lines)


def _get_consent_as_of_visit(
    visits: DataFrame, consent_entries: DataFrame
) -> DataFrame:
    """Return the latest consent per ``pid`` as of each ``clinic_date``, inclusive.

    Entries on the same day are resolved to the strictest one.
    """
    entries = consent_entries.selectExpr(
        "pid", "date(initial_visit) AS day", f"{_CONSENT_STRICTNESS} AS strictness"
    )
    as_of_window = Window.partitionBy("pid").orderBy("day")
    return (
        union_by_name(
            [entries, visits.selectExpr("pid", "clinic_date AS day", "true AS due")]
        )
        .dropna(subset=["pid", "day"])
        .groupBy("pid", "day")
        .agg(F.max("strictness").alias("strictness"), F.bool_or("due").alias("due"))
        .withColumn(
            "in_force", F.last("strictness", ignorenulls=True).over(as_of_window)
        )
        .filter("due")
        .selectExpr(
            "pid", "day AS clinic_date", f"coalesce(in_force, {_OPEN}) AS in_force"
        )
    )


def build_worklist(
    schedules: DataFrame,
    consent_entries: DataFrame,
    draws: DataFrame,
    today: date,
    limit_ml: float = DONATION_LIMIT_ML,
) -> DataFrame:
    """Return the ``action``, remaining volume and missing types per non-blank line and patient."""
    lines = explode_schedule_lines(schedules, "clinic_date").filter(
        normalize_full_name(*NAME_COLUMNS) != ""
    )
    visits = materialize(_with_patients(lines, consent_entries))
    missing_types_sql = ", ".join(
        f"IF({c} IS NULL, '{t}', NULL)" for c, t in PROCESSING_TYPES.items()
    )
    eligibility = (
        _get_consent_as_of_visit(visits, consent_entries)
        .join(summarize_draws(draws, today), "pid", "left")
        .selectExpr(
            "pid",
            "clinic_date",
            "in_force",
            f"greatest({limit_ml:f}D - nvl(volume_drawn_8wk, 0), 0) AS allowance_ml",
            f"nullif(concat_ws(',', {missing_types_sql}), '') AS missing_types",
        )
    )
    return balanced_join(
        visits, eligibility, ["pid", "clinic_date"], "left", few_on_right=True
    ).selectExpr(
        *lines.columns,
        "pid",
        "coalesce(ambiguous, false) AS ambiguous",
        f"""CASE WHEN pid IS NULL THEN 'identify'
                 WHEN in_force = {_REFUSED} THEN 'leave'
                 WHEN in_force = {_AGREED} THEN IF(allowance_ml = 0, 'rest', 'draw')
                 ELSE 'ask' END AS action""",
        "allowance_ml",
        "missing_types",
    )


def clinic_worklist(
    spark: SparkSession, data_dir: str, *, today: date | None = None
) -> DataFrame:
    """Assign each person on an upcoming schedule an action: draw, rest, ask, leave or identify.

    The effective consent is the strictest entry from the latest entry date on or before the clinic
    date; undated and later entries are ignored. The action is ``leave`` if consent was refused,
    ``ask`` if it is pending or missing, ``rest`` if the eight-week limit has been reached, and
    otherwise ``draw``. A name missing from the consent log gets ``identify``: it is misspelt, or
    the person was never asked. An ``ambiguous`` line has one row per patient with that name, so
    confirm the patient's identity before acting on any of them.

    The allowance is computed as of today, so it is a lower bound for the clinic date.
    """
    today = today or date.today()
    bank = Biobank(spark, data_dir)
    upcoming = bank.table("schedules").filter(F.col("clinic_date") >= today)
    return build_worklist(upcoming, bank.consent_entries(), bank.draws(), today)
