"""Source table schemas and readers. Each ``<data_dir>/<name>.parquet`` is a file or a folder."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "registry_patients": """
        pid bigint, registry string, mrn string, first_name string, last_name string,
        birth_date date, sex string""",
    "consent_log": """
        pid bigint, sheet string, first_name string, last_name string,
        initial_visit timestamp_ntz, cancer_type string, consent_to_biorepository string,
        consent_to_blood string, most_recent_blood string, medical_oncologist string,
        consented_by string, comment_text string""",
    "blood_draws": """
        pid bigint, registry string, vid string, sp_id string, collection_date string,
        proc_type string, entered_at timestamp_ntz""",
    "box_slots": """
        pid bigint, box string, box_position string, specimen_id string, disease_db string,
        collection_date timestamp_ntz, processing_type string, volume_ml double,
        draw_time string, freeze_time string, processor string, comment_text string,
        availability_note string""",
    "mets_findings": """
        pid bigint, registry string, found_on date, body_site string, comment_text string""",
    "schedules": "schedule_id bigint, clinic string, clinic_date date, names_raw string",
    "lookup_requests": "request_id bigint, id_kind string, pid bigint, id_text string",
    "csv_files": "file_id bigint, site_id bigint, file_name string, file_text string",
    "workbook_files": "file_id bigint, site_id bigint, file_name string, file_bytes binary",
    "export_dictionary": "line_no bigint, export_name string, field_name string, dtype string",
}

# Approximate micro-batch size limit when a stream processes a backlog.
BYTES_PER_BATCH = 64 * 1024**3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a stream of existing and newly arriving files."""
    # By default, Spark would skip a file that arrives with a modification time over a week old.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
