"""Read raw delivery files from disk into DataFrames that match the delivery table schemas.

::

    <data_dir>/sites/<site number>/id_key_p.csv, tracking.xlsx, ...
    <data_dir>/dictionaries/export_p.csv, ...       with the columns Field and dtype
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.sources.csv_files import read_records
from cryoledger.sources.records import field_under

SITES = "sites"
_DICTIONARIES = "dictionaries"
_FILE_TEXT_EXPR = "make_valid_utf8(string(content)) AS file_text"


def _read_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return files.selectExpr(
        "xxhash64(substring_index(path, '/', -2)) AS file_id",
        "try_cast(split_part(path, '/', -2) AS bigint) AS site_id",
        "split_part(path, '/', -1) AS file_name",
        "content",
    )


def _read_site_files(
    spark: SparkSession, data_dir: str, pattern: str, content_expr: str
) -> DataFrame:
    return _read_files(spark, f"{data_dir}/{SITES}", pattern).selectExpr(
        "file_id",
        "coalesce(site_id, raise_error(file_name || ' is not in a numbered folder')) AS site_id",
        "file_name",
        content_expr,
    )


def csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sites' CSV files as UTF-8 text."""
    return _read_site_files(spark, data_dir, "*.csv", _FILE_TEXT_EXPR)


def workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sites' workbooks as bytes."""
    return _read_site_files(spark, data_dir, "*.{xlsx,xlsm}", "content AS file_bytes")


def export_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data dictionary entries, numbered by position within each file."""
    files = _read_files(spark, f"{data_dir}/{_DICTIONARIES}", "export_?.csv")
    return read_records(files.selectExpr("file_name", _FILE_TEXT_EXPR)).select(
        F.col("record_no").alias("line_no"),
        F.regexp_extract("file_name", r"export_(.)\.csv", 1).alias("export_name"),
        field_under("Field").alias("field_name"),
        field_under("dtype").alias("dtype"),
    )


READERS = {
    "csv_files": csv_files,
    "workbook_files": workbook_files,
    "export_dictionary": export_dictionary,
}
