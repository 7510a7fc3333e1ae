"""Annotate each exported specimen with the donor's clinical state as of its collection date."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cryoledger.functions.parsing import timestamp, whole_number
from cryoledger.operators.joins import balanced_join
from cryoledger.operators.projection import union_by_name
from cryoledger.plans.bank import Biobank
from cryoledger.plans.deliveries.layouts import METS_FILES
from cryoledger.plans.deliveries.loading import parse_files
from cryoledger.plans.exports.conversion import (
    load_export_files,
    get_valid_records,
    typed_field,
)
from cryoledger.sources.csv_files import explode_records
from cryoledger.sources.records import Field, conform
from cryoledger.workspace import materialize

_DATE_FIELDS = {"p": "BirthDate", "d": "DxDate", "v": "VisitDate"}
_FINDING_LAYOUT = (
    Field("pid", "PID", whole_number),
    Field("found_on", "FoundOn", timestamp),
)


def extract_clinical_facts(records: DataFrame, mets_records: DataFrame) -> DataFrame:
    """Select each record's annotation fields, with its date as ``day`` and source as ``kind``."""
    date_columns = (
        F.when(F.col("export_name") == export, typed_field(header, "timestamp_ntz"))
        for export, header in _DATE_FIELDS.items()
    )
    export_facts = records.select(
        F.col("export_name").alias("kind"),
        typed_field("PID", "bigint").alias("pid"),
        F.coalesce(*date_columns).cast("date").alias("day"),
        typed_field("VID", "string").alias("vid"),
        typed_field("SpID", "string").alias("sp_id"),
        typed_field("Grade", "bigint").alias("grade"),
        typed_field("Stage", "string").alias("stage"),
        typed_field("Marker", "double").alias("marker"),
    )
    findings = conform(mets_records, _FINDING_LAYOUT).accepted
    return union_by_name(
        [
            export_facts,
            findings.selectExpr("'mets' AS kind", "pid", "date(found_on) AS day"),
        ]
    )


def build_daily_states(facts: DataFrame) -> DataFrame:
    """Compute each patient's clinical state as of each visit date.

    Facts are pre-aggregated by day, so a patient's window has at most one row per calendar day.
    """

    def max_for_kind(kind: str, value_sql: str) -> Column:
        return F.expr(f"max(IF(kind = '{kind}', {value_sql}, NULL))")

    patient_window = Window.partitionBy("pid")
    cumulative_window = patient_window.orderBy("day")
    return (
        facts.dropna(subset=["pid", "day"])
        .groupBy("pid", "day")
        .agg(
            max_for_kind("p", "day").alias("born"),
            max_for_kind("d", "struct(day AS dx_day, grade, stage)").alias("diagnosis"),
            max_for_kind("v", "marker").alias("marker"),
            F.expr("bool_or(kind = 'v') AS visited"),
            F.expr("bool_or(kind = 'mets') AS found"),
        )
        .withColumns(
            {
                "age_days": F.datediff("day", F.min("born").over(patient_window)),
                "diagnosis": F.last("diagnosis", ignorenulls=True).over(
                    cumulative_window
                ),
                "marker": F.last("marker", ignorenulls=True).over(cumulative_window),
                "metastatic": F.bool_or("found").over(cumulative_window),
            }
        )
        .filter("visited")
        .selectExpr(
            "pid", "day AS visit_day", "age_days", "diagnosis.*", "marker", "metastatic"
        )
    )


def annotate_with_visit_state(facts: DataFrame) -> DataFrame:
    """Join each distinct specimen to the state on its visit's earliest date (null if unknown)."""
    specimens = (
        facts.filter("kind = 's'").select("pid", "vid", "sp_id").dropna().distinct()
    )
    visits = (
        facts.filter("kind = 'v'")
        .groupBy("pid", "vid")
        .agg(F.min("day").alias("visit_day"))
    )
    specimen_visits = balanced_join(
        specimens, visits, ["pid", "vid"], "left", few_on_right=True
    )
    states = build_daily_states(facts)
    annotated = balanced_join(
        specimen_visits, states, ["pid", "visit_day"], "left", few_on_right=True
    )
    return annotated.select(*specimens.columns, *states.drop("pid").columns)


def annotate_specimens(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish each exported specimen with its donor's age, diagnosis, marker and metastatic status.

    Only facts dated on or before the visit are used. Same-day ties are broken by highest grade and
    then stage for diagnoses, and by highest value for markers. Writes to ``annotated_specimens``.
    """
    bank = Biobank(spark, data_dir, store_dir)
    mets_records = explode_records(parse_files(bank.table("csv_files"), METS_FILES))
    facts = extract_clinical_facts(
        get_valid_records(load_export_files(bank)), mets_records
    )
    return bank.store.publish(
        "annotated_specimens", annotate_with_visit_state(materialize(facts, "kind"))
    )
