"""Decode spreadsheet workbooks in parallel."""

from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cryoledger.operators.joins import balanced_join
from cryoledger.operators.projection import union_by_name
from cryoledger.operators.sizing import (
    split_files_by_size,
    shuffle_partitions,
    repartition_if_small,
)
from cryoledger.sources import xlsx
from cryoledger.workspace import materialize

cloudpickle.register_pickle_by_value(xlsx)

LARGE_FILE_BYTES = 4 * 2**20

# Capped because each shard gets a full copy of the file and re-reads its shared strings.
_MAX_SHARDS = 32

_SOURCE_COLUMNS = ("file_id", "site_id", "file_name")
_STRING_LIST_TYPE = pa.list_(pa.string())
_ROW_TYPE = pa.struct(
    {"row_no": pa.int64(), "kinds": _STRING_LIST_TYPE, "fields": _STRING_LIST_TYPE}
)
_DECODED_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "site_id": pa.int64(),
        "file_name": pa.string(),
        "error": pa.string(),
        "sheets": _STRING_LIST_TYPE,
        "missing_sheets": _STRING_LIST_TYPE,
        "sheet": pa.string(),
        "headers": _STRING_LIST_TYPE,
        "rows": pa.list_(_ROW_TYPE),
    }
)
_ROWS_PER_BLOCK = 1_000
_BLOCKS_PER_BATCH = 50
_MIN_BYTES_PER_TASK = 2**18


def decode_workbooks(
    files: DataFrame, sheets: Sequence[str] | None = None
) -> DataFrame:
    """Decode the workbooks in ``file_bytes``; use the functions below to query the result.

    The result has one status row per file, with a null ``sheet``, and blocks of rows for the
    requested ``sheets`` (all by default). A file that is corrupt anywhere or lacks a requested
    sheet produces only its status row. Materialize the result if it is used more than once.

    A small file is decoded by a single task. The sheets of a large file are sharded across
    multiple tasks.
    """
    contents = files.select(*_SOURCE_COLUMNS, "file_bytes")
    small, large = split_files_by_size(contents, "file_bytes", LARGE_FILE_BYTES)
    unsharded = repartition_if_small(small, _MIN_BYTES_PER_TASK)
    decoded = _decode_shards(
        unsharded.selectExpr("*", "0 AS share", "1 AS shares"), sheets
    )
    return (
        decoded
        if large is None
        else union_by_name([decoded, _decode_large(large, sheets)])
    )


def _decode_large(contents: DataFrame, sheets: Sequence[str] | None) -> DataFrame:
    """Decode each file in shards, discarding all of its data rows if any shard is corrupt."""
    shard_count_sql = (
        f"least(2L * octet_length(file_bytes) DIV {LARGE_FILE_BYTES}, {_MAX_SHARDS})"
    )
    shards = contents.selectExpr("*", f"{shard_count_sql} AS shares").selectExpr(
        "*", "explode(sequence(0, shares - 1)) AS share"
    )
    repartitioned = shards.repartition(
        shuffle_partitions(contents.sparkSession), "file_id", "share"
    )
    decoded = materialize(_decode_shards(repartitioned, sheets))
    file_statuses = (
        decoded.where("sheet IS NULL")
        .groupBy(*_SOURCE_COLUMNS)
        .agg(
            F.max("error").alias("error"),
            F.max("sheets").alias("sheets"),
            F.expr(
                "IF(max(error) IS NULL, max(missing_sheets), NULL) AS missing_sheets"
            ),
        )
    )
    valid_files = file_statuses.where("error IS NULL").select("file_id")
    blocks = decoded.where("sheet IS NOT NULL")
    valid_blocks = balanced_join(blocks, valid_files, ["file_id"], few_on_right=True)
    return union_by_name([file_statuses, valid_blocks])


def _decode_shards(shards: DataFrame, sheets: Sequence[str] | None) -> DataFrame:
    """Decode each shard's sheets, starting at index ``share`` with a stride of ``shares``."""

    def iter_blocks(metadata: dict, file: dict) -> Iterator[dict]:
        workbook = xlsx.Workbook(file["file_bytes"])
        missing = [sheet for sheet in sheets or () if sheet not in workbook.sheets]
        yield {**metadata, "sheets": list(workbook.sheets), "missing_sheets": missing}
        for sheet in list(workbook.sheets)[file["share"] :: file["shares"]]:
            rows, headers = workbook.rows(sheet), []
            while block := list(islice(rows, _ROWS_PER_BLOCK)):
                headers = next(
                    (fields for row_no, _, fields in block if row_no == 1), headers
                )
                if not missing and (sheets is None or sheet in sheets):
                    yield {
                        **metadata,
                        "sheet": sheet,
                        "headers": headers,
                        "rows": block,
                    }

    def decode_file(file: dict) -> list[pa.RecordBatch]:
        metadata = {name: file[name] for name in _SOURCE_COLUMNS}
        try:
            blocks, batches = iter_blocks(metadata, file), []
            while batch_blocks := list(islice(blocks, _BLOCKS_PER_BATCH)):
                batches.append(
                    pa.RecordBatch.from_pylist(batch_blocks, _DECODED_SCHEMA)
                )
            return batches
        except xlsx.CORRUPT_FILE_ERRORS as exc:
            status = {**metadata, "error": f"{type(exc).__name__}: {exc}"}
            return [pa.RecordBatch.from_pylist([status], _DECODED_SCHEMA)]

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_struct_array():
                yield from decode_file(file.as_py())

    return shards.mapInArrow(decode_partition, from_arrow_schema(_DECODED_SCHEMA))


def get_file_statuses(decoded: DataFrame) -> DataFrame:
    """Return one row per file, with its decoding ``error`` (if any) and ``missing_sheets``."""
    return decoded.where("sheet IS NULL").select(
        *_SOURCE_COLUMNS, "error", "missing_sheets"
    )


def get_sheet_names(decoded: DataFrame) -> DataFrame:
    """Return one row per readable file, listing all its ``sheets``, including empty ones."""
    return decoded.where("sheet IS NULL AND error IS NULL").select(
        *_SOURCE_COLUMNS, "sheets"
    )


def get_rejected_workbooks(decoded: DataFrame) -> DataFrame:
    """Return rejected files, with ``reason`` set to ``unreadable`` or ``missing_sheet``."""
    return (
        get_file_statuses(decoded)
        .where("error IS NOT NULL OR size(missing_sheets) > 0")
        .withColumn(
            "reason", F.expr("IF(error IS NULL, 'missing_sheet', 'unreadable')")
        )
    )


def extract_sheet_records(decoded: DataFrame) -> DataFrame:
    """Return each sheet's data rows as records, using its row 1 as ``headers``."""
    rows = decoded.selectExpr(*_SOURCE_COLUMNS, "sheet", "headers", "inline(rows)")
    return rows.where("row_no > 1").drop("kinds")


def extract_sheet_cells(decoded: DataFrame) -> DataFrame:
    """Return one row per non-null cell, with its address, type and text."""
    return (
        decoded.selectExpr("file_id", "sheet", "inline(rows)")
        .selectExpr(
            "file_id", "sheet", "row_no", "posexplode(arrays_zip(kinds, fields))"
        )
        .selectExpr(
            "file_id",
            "sheet",
            "row_no",
            "pos + 1 AS column_no",
            "col.kinds AS cell_kind",
            "col.fields AS cell",
        )
        .where("cell IS NOT NULL")
    )
