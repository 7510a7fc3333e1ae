"""Unpivot delivered files into raw cells, for schemas that are not known in advance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.operators.joins import balanced_join
from cryoledger.operators.sizing import repartition_if_small
from cryoledger.plans.bank import Biobank
from cryoledger.plans.deliveries.layouts import METS_FILES, select_files_by_name
from cryoledger.sources.csv_files import read_headers, read_records
from cryoledger.sources.records import field_under
from cryoledger.sources.workbooks import (
    decode_workbooks,
    get_rejected_workbooks,
    extract_sheet_cells,
)
from cryoledger.workspace import materialize, materialize_with_metrics

# Approximate number of headers per hash bucket when joining records to the union of all headers.
HEADERS_PER_BLOCK = 1_000


def unpivot_csv_files(files: DataFrame) -> DataFrame:
    """Return one row per record and header in that record's file."""
    return (
        read_records(files.select("file_id", "file_text"))
        .selectExpr(
            "file_id",
            "record_no",
            "inline(arrays_zip(headers, fields)) AS (header, cell)",
        )
        .filter("header IS NOT NULL")
    )


def unpivot_with_all_headers(files: DataFrame) -> DataFrame:
    """Return one row per record and header across all files, with null for missing values."""
    file_contents = files.select("file_id", "file_text")
    distinct_headers = (
        read_headers(file_contents)
        .select(F.explode_outer("headers"))
        .dropna()
        .distinct()
    )
    headers, metrics = materialize_with_metrics(
        distinct_headers.toDF("header"), F.count("*").alias("headers")
    )
    num_blocks = metrics["headers"] // HEADERS_PER_BLOCK + 1
    header_blocks = headers.groupBy(
        F.expr(f"pmod(hash(header), {num_blocks}) AS block")
    ).agg(F.collect_list("header").alias("stacked"))
    records = read_records(file_contents).selectExpr(
        "*", f"explode(sequence(0, {num_blocks - 1})) AS block"
    )
    return (
        balanced_join(records, header_blocks, ["block"], few_on_right=True)
        .withColumn("header", F.explode("stacked"))
        .select(
            "file_id", "record_no", "header", field_under(F.col("header")).alias("cell")
        )
    )


def scan_csv_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every delivered CSV file using its own header row, keeping values as strings."""
    return unpivot_csv_files(
        repartition_if_small(Biobank(spark, data_dir).table("csv_files"))
    )


def build_mets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the registries' metastasis exports by header name, allowing different schemas."""
    return unpivot_with_all_headers(
        select_files_by_name(Biobank(spark, data_dir).table("csv_files"), METS_FILES)
    )


def scan_workbook_cells(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Decode every sheet of every delivered workbook into cells.

    Unreadable files are reported in ``unreadable_workbooks`` and do not fail the job.
    """
    bank = Biobank(spark, data_dir, store_dir)
    decoded = materialize(decode_workbooks(bank.table("workbook_files")))
    bank.store.report("unreadable_workbooks", get_rejected_workbooks(decoded))
    return extract_sheet_cells(decoded)
