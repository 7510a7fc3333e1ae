"""Cleaning rules shared by the snapshot, audit and streaming jobs.

These rules do not deduplicate: if a patient is listed in two registries, each of their consent
entries and aliquots appears twice in the snapshots. The ``identity_conflicts`` job lists such
patients.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cryoledger.functions.codes import decode, map_lookup
from cryoledger.functions.parsing import timestamp, whole_number
from cryoledger.functions.specimens import standardize_processing_type
from cryoledger.operators.joins import balanced_join
from cryoledger.operators.projection import with_column_evaluated_once
from cryoledger.operators.validation import ValidationResult, first_unparseable_field
from cryoledger.protocol import DRAW_VOLUMES_ML, REGISTRIES, SiteProtocol

ID_KEY_COLUMNS = ("pid", "mrn", "first_name", "last_name", "birth_date", "sex", "db")
TRACKING_COLUMNS = (
    "pid",
    "mrn",
    "first_name",
    "last_name",
    "initial_visit",
    "cancer_type",
    "consent_to_biorepository",
    "consent_to_blood",
    "most_recent_blood",
    "medical_oncologist",
    "consented_by",
    "clinic",
)
ALIQUOT_COLUMNS = (
    "pid",
    "mrn",
    "first_name",
    "last_name",
    "specimen_id",
    "disease_db",
    "collection_date",
    "processing_type",
    "volume_ml",
    "draw_time",
    "freeze_time",
    "box_position",
    "box",
    "processor",
    "comment_text",
    "availability_note",
)
DRAW_COLUMNS = ("pid", "vid", "sp_id", "collection_date", "proc_type", "volume_drawn")


def in_known_registry() -> Column:
    """Return whether a patient row comes from one of the registries that a refresh reads."""
    return F.col("registry").isin(*REGISTRIES)


def build_identity_key(registry_patients: DataFrame) -> DataFrame:
    """Return the patients of the four known registries, with the registry name as ``db``."""
    patients = registry_patients.filter(in_known_registry())
    return patients.withColumn("db", map_lookup("registry", REGISTRIES)).select(
        *ID_KEY_COLUMNS
    )


def clean_consent_log(
    consent_log: DataFrame, protocol: SiteProtocol = SiteProtocol()
) -> ValidationResult:
    """Decode the clinic sheet entries that have a pid, and add a ``clinic`` column.

    An entry is rejected if any of its codes cannot be parsed as an integer.
    """
    sheets = protocol.clinic_sheets
    code_books = protocol.code_books
    entries = consent_log.filter(F.col("sheet").isin(*sheets)).filter("pid IS NOT NULL")
    parsed_codes = F.struct(
        *(whole_number(column).alias(column) for column in code_books)
    )
    code_fields = {
        column: (F.col(column), F.col(f"numbers.{column}")) for column in code_books
    }
    validated = with_column_evaluated_once(entries, "numbers", parsed_codes).withColumn(
        "rejected_column", first_unparseable_field(code_fields)
    )
    labels = {
        column: decode(code, code_books[column])
        for column, (_, code) in code_fields.items()
    }
    return ValidationResult(
        validated.filter("rejected_column IS NULL")
        .withColumns({**labels, "clinic": F.replace("sheet", F.lit(" "))})
        .drop("sheet", "numbers", "rejected_column"),
        validated.filter("rejected_column IS NOT NULL")
        .drop("numbers")
        .withColumn("reason", F.lit("bad_code")),
    )


def _with_identity(
    rows: DataFrame,
    id_key: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    projected = rows.select(*(column for column in columns if column not in id_columns))
    return balanced_join(
        projected, id_key.select("pid", *id_columns), ["pid"], "left"
    ).select(*columns)


def build_tracking_table(consent_entries: DataFrame, id_key: DataFrame) -> DataFrame:
    """Left join decoded consent entries to the identity key, repeating an entry for each match."""
    return _with_identity(consent_entries, id_key, ["mrn"], TRACKING_COLUMNS)


def aliquot_table(box_slots: DataFrame, id_key: DataFrame) -> DataFrame:
    """Return all filled box slots, enriched with the patient's MRN and name."""
    filled_slots = box_slots.filter("pid IS NOT NULL").withColumn(
        "volume_ml", F.nanvl("volume_ml", F.lit(None))
    )
    return _with_identity(
        filled_slots, id_key, ["mrn", "first_name", "last_name"], ALIQUOT_COLUMNS
    )


def count_key_rows(id_key: DataFrame) -> DataFrame:
    """Count the identity key rows for each pid, as ``key_rows``."""
    return (
        id_key.filter("pid IS NOT NULL")
        .groupBy("pid")
        .agg(F.count("*").alias("key_rows"))
    )


def with_key_rows(rows: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Add ``key_rows`` from the result of `count_key_rows`. Expects only a few rows per pid."""
    return rows.join(key_counts, "pid", "left").fillna(0, "key_rows")


def clean_draws(
    blood_draws: DataFrame, volumes: Mapping[str, float] = DRAW_VOLUMES_ML
) -> ValidationResult:
    """Parse collection dates, standardize processing types and add ``volume_drawn``.

    Other columns pass through unchanged. Rows with a null date represent visits without a draw
    and are dropped. Rows with an unparseable date are rejected.
    """
    dated_draws = blood_draws.filter("collection_date IS NOT NULL")
    parsed = with_column_evaluated_once(
        dated_draws, "collected", timestamp("collection_date")
    )
    return ValidationResult(
        parsed.filter("collected IS NOT NULL")
        .withColumns(
            {
                "collection_date": F.col("collected"),
                "proc_type": standardize_processing_type("proc_type"),
            }
        )
        .withColumn("volume_drawn", map_lookup("proc_type", volumes))
        .drop("collected"),
        parsed.filter("collected IS NULL")
        .drop("collected")
        .withColumns(
            {"rejected_column": F.lit("collection_date"), "reason": F.lit("bad_date")}
        ),
    )
