"""Streaming jobs for clinic consent entries and schedules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.operators.prefilter import prefilter_by_keys
from cryoledger.operators.projection import union_by_name
from cryoledger.operators.skipping import key_bucket, prune_pages, write_sorted
from cryoledger.plans.bank import Biobank
from cryoledger.plans.curation.rules import (
    clean_consent_log,
    count_key_rows,
    with_key_rows,
)
from cryoledger.plans.reports.accruals import select_accruals
from cryoledger.plans.schedules.prep import (
    NAME_COLUMNS,
    build_patient_summaries,
    prepare_schedules,
    explode_schedule_lines,
)
from cryoledger.protocol import SiteProtocol
from cryoledger.sources.tables import stream_table
from cryoledger.streaming.folding import start_incremental_aggregation
from cryoledger.streaming.runner import RunningStream, resolve_output_folder, start
from cryoledger.streaming.tables import AppendTable
from cryoledger.workspace import materialize, new_folder

_MONTHLY_KEYS = ["clinic", "cancer_type", "month_end"]
_ACCRUALS_SCHEMA = "clinic string, cancer_type string, month_end date, accruals bigint"
_SCHEDULE_COUNTS_SCHEMA = """
    schedule_id bigint, line_count bigint, not_found bigint, ambiguous bigint, cleared bigint,
    recently_drawn bigint"""


def start_accruals(
    consent_log: DataFrame,
    id_key: DataFrame,
    output_dir: str,
    every: str | None = None,
    protocol: SiteProtocol = SiteProtocol(),
) -> RunningStream:
    """Maintain accrual counts by clinic, cancer type and month.

    As in the tracking snapshot, an entry counts once per identity row of its patient. Entries are
    pre-aggregated per patient and then multiplied to avoid join fan-out. The identity rows are
    counted once, when the stream starts.
    """
    spark = id_key.sparkSession
    lookup_path = new_folder(id_key.sparkSession, "key-rows")
    key_counts = count_key_rows(id_key).withColumn("bucket", key_bucket("pid"))
    write_sorted(key_counts, "bucket", lookup_path)
    lookup_df = spark.read.schema(key_counts.schema).parquet(lookup_path)
    total_accruals = F.expr("sum(accruals) AS accruals")

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        counts = materialize(batch_df.groupBy("pid", *_MONTHLY_KEYS).count())
        pruned_df = prune_pages(
            lookup_df, "bucket", counts.withColumn("bucket", key_bucket("pid"))
        )
        per_patient = with_key_rows(
            counts, prefilter_by_keys(pruned_df, counts.select("pid"))
        )
        weighted = per_patient.selectExpr(
            *_MONTHLY_KEYS, "count * greatest(key_rows, 1) AS accruals"
        )
        return weighted.groupBy(_MONTHLY_KEYS).agg(total_accruals)

    def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(updates_df)
            .groupBy(_MONTHLY_KEYS)
            .agg(total_accruals)
        )

    enrolments = select_accruals(clean_consent_log(consent_log, protocol).accepted)
    monthly = enrolments.select("pid", *_MONTHLY_KEYS)
    return start_incremental_aggregation(
        monthly,
        output_dir,
        _MONTHLY_KEYS,
        aggregate_batch,
        merge,
        every,
        _ACCRUALS_SCHEMA,
    )


def count_lines_by_status(schedules: DataFrame, prepared_df: DataFrame) -> DataFrame:
    """Count the unmatched, ambiguous, cleared and recently drawn lines in each schedule.

    A line is cleared if it matches exactly one patient and all of its rows have both consents.
    """
    has_consents = F.expr(
        "consent_to_biorepository <=> 'Yes' AND consent_to_blood <=> 'Yes'"
    )
    per_line = prepared_df.groupBy("schedule_id", "line_no").agg(
        F.expr("min(pid) = max(pid) AS one_patient"),
        F.bool_and(has_consents).alias("agreed"),
        F.expr("bool_or(volume_drawn_8wk > 0) AS gave_blood"),
    )
    return (
        union_by_name([per_line, schedules.select("schedule_id")])
        .groupBy("schedule_id")
        .agg(
            F.expr("count(line_no) AS line_count"),
            F.expr("count(line_no) - count(one_patient) AS not_found"),
            F.expr("count_if(NOT one_patient) AS ambiguous"),
            F.expr("count_if(one_patient AND agreed) AS cleared"),
            F.expr("count_if(gave_blood) AS recently_drawn"),
        )
    )


def start_schedule_prep(
    schedules: DataFrame,
    patient_summaries: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> RunningStream:
    """Append each schedule's prepared rows to ``prepared`` and its status counts to ``counts``.

    ``patient_summaries`` is materialized once, when the stream starts.
    """
    spark = schedules.sparkSession
    patient_summaries = materialize(patient_summaries)
    prepared_schema = (
        explode_schedule_lines(schedules).join(patient_summaries, NAME_COLUMNS).schema
    )
    prepared_table = AppendTable(spark, f"{output_dir}/prepared", prepared_schema)
    counts_table = AppendTable(spark, f"{output_dir}/counts", _SCHEDULE_COUNTS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prepared_df = prepared_table.append(
            prepare_schedules(batch_df, patient_summaries), batch_id
        )
        counts_table.append(count_lines_by_status(batch_df, prepared_df), batch_id)

    query = start(schedules.writeStream.foreachBatch(process_batch), output_dir, every)
    return RunningStream([query], counts_table.read)


def stream_accruals(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update monthly enrolment counts by clinic and cancer type from the consent log stream."""
    stream_df = stream_table(spark, data_dir, "consent_log")
    bank = Biobank(spark, data_dir)
    output_dir = resolve_output_folder(spark, store_dir, "accruals")
    return start_accruals(
        stream_df, bank.id_key(), output_dir, protocol=bank.protocol
    ).drain()


def stream_schedule_prep(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    today: date | None = None,
) -> DataFrame:
    """Prepare each incoming clinic schedule and return its line counts by status."""
    today = today or date.today()
    patient_summaries = build_patient_summaries(
        *Biobank(spark, data_dir, store_dir).snapshots("tracking", "draws"), today
    )
    stream_df = stream_table(spark, data_dir, "schedules")
    output_dir = resolve_output_folder(spark, store_dir, "schedules")
    return start_schedule_prep(stream_df, patient_summaries, output_dir).drain()
