"""Write WARC archives, make them splittable, and read them in parallel.

An archive compressed as a single gzip stream must be read sequentially by one task.
``normalise_archives`` decompresses it once, rewrites each record as a separate gzip member, and
writes a sidecar index. This gives every task random access to the records.
"""

import gzip
import json
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cryoledger.llm.storage import (
    TaskFileSystem,
    prepare_output_folder,
    repartition_per_file,
)
from cryoledger.llm.tables import read_corpus_table
from cryoledger.llm.warc_format import (
    CORRUPTION_ERRORS,
    GZIP_WBITS,
    format_record,
    parse_record,
    split_into_members,
)
from cryoledger.operators.prefilter import sparse_left_join
from cryoledger.sources.filesystem import Folder
from cryoledger.workspace import materialize, new_folder

COMPRESSION_LEVEL = 6
BYTES_PER_SPLIT = 2**25

_BYTES_PER_BATCH = 2**23
_INDEX_SUFFIX = ".index.jsonl"
_INDEX_SCHEMA = """
    archive string, offset bigint, length bigint,
    record_type string, record_id string, url string"""
_REPORT_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "error": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
    }
)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``, linking each duplicate page to the first page with the same payload.

    Only digests are aggregated, and only pages that may have a duplicate payload are joined.
    """
    captures = pages.selectExpr(
        "page_id", "url", "CAST(coalesce(html, '') AS binary) AS payload"
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    duplicate_digests = materialize(
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.expr("min(IF(page_id IS NULL, NULL, struct(page_id, url))) AS original"),
            F.count("*").alias("pages"),
        )
        .where("pages > 1")
        .drop("pages")
    )
    original = F.expr("IF(page_id <=> original.page_id, NULL, original)")
    return sparse_left_join(captures, duplicate_digests, ["digest"]).withColumn(
        "original", original
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = COMPRESSION_LEVEL,
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row to the empty ``folder``.

    Each file is a single gzip stream. The payload is the UTF-8 HTML, of any length, with null
    treated as empty. Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest
    ``page_id`` gets a response record and the others get revisit records. Duplicate rows each get
    a record of the same type. A page without an ID is never referenced, and a missing URL defaults
    to ``about:blank``. Other columns are ignored, and empty input produces no archive.
    """
    uri = prepare_output_folder(pages.sparkSession, folder)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = _iter_rows(batches)
        if first := next(captures, None):
            name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
            compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
            with TaskFileSystem(uri).create(name) as archive:
                for capture in chain([first], captures):
                    archive.write(
                        compressor.compress(format_record(**capture, date=date))
                    )
                archive.write(compressor.flush())
            yield pa.record_batch({"archive": [name]})

    captures = _with_originals(pages, min_revisit_bytes).drop("digest")
    captures.mapInArrow(write_partition, "archive string").write.parquet(
        f"{folder}/_manifest"
    )


def _normalise_archive(
    name: str, source: TaskFileSystem, target: TaskFileSystem, level: int
) -> dict:
    record_count, offset, error = 0, 0, None
    with (
        source.open(name) as compressed_file,
        target.create(name + _INDEX_SUFFIX) as index,
        target.create(name) as archive,
    ):
        try:
            for fields, member in split_into_members(gzip.open(compressed_file), level):
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": len(member),
                    "record_type": fields.get("warc-type"),
                    "record_id": fields.get("warc-record-id"),
                    "url": fields.get("warc-target-uri"),
                }
                archive.write(member)
                index.write(json.dumps(entry).encode() + b"\n")
                record_count, offset = record_count + 1, offset + len(member)
        except (*CORRUPTION_ERRORS, gzip.BadGzipFile) as exc:
            error = f"{type(exc).__name__}: {exc}"
    return {"archive": name, "records": record_count, "bytes": offset, "error": error}


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = COMPRESSION_LEVEL
) -> DataFrame:
    """Rewrite each ``*.warc.gz`` in ``source`` to the empty ``target``, one gzip member per record.

    Each archive is streamed by one task, holding one record in memory at a time. Records are
    preserved byte for byte, and ``<archive>.index.jsonl`` lists their offsets and lengths. Returns
    one row per ``archive`` with its ``records``, ``bytes`` and ``error``. For a corrupt archive,
    the records before the corruption are kept. An empty file has no records.
    """
    source_uri = Folder(spark, source).uri
    target_uri = prepare_output_folder(spark, target)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file in _iter_rows(batches):
            report = _normalise_archive(
                file["name"],
                TaskFileSystem(source_uri),
                TaskFileSystem(target_uri),
                level,
            )
            yield pa.RecordBatch.from_pylist([report], _REPORT_SCHEMA)

    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(source)
    )
    file_names = repartition_per_file(
        listing.selectExpr("substring_index(path, '/', -1) AS name"), "name"
    )
    reports = file_names.mapInArrow(
        normalise_partition, from_arrow_schema(_REPORT_SCHEMA)
    )
    reports.write.parquet(f"{target}/report")
    return spark.read.schema(reports.schema).parquet(f"{target}/report")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index entries of all normalised archives in ``folder``."""
    return spark.read.schema(_INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{_INDEX_SUFFIX}"
    )


def read_records(
    index_entries: DataFrame, folder: str, bytes_per_split: int = BYTES_PER_SPLIT
) -> DataFrame:
    """Read the records referenced by ``index_entries``, any subset of the ``read_index`` rows.

    Each task reads the records that start within one split of one archive. A revisit record has a
    null ``payload`` but reports the size and digest of the original payload.
    """
    uri = Folder(index_entries.sparkSession, folder).uri

    def read_split(archive: str, members: list[dict]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        with TaskFileSystem(uri).open(archive) as file:
            for member in members:
                record = zlib.decompress(
                    file.read_at(member["length"], member["offset"]), GZIP_WBITS
                )
                records.append(parse_record(record))
                buffered_bytes += len(record)
                if buffered_bytes >= _BYTES_PER_BATCH or member is members[-1]:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in _iter_rows(batches):
            yield from read_split(split["archive"], split["members"])

    splits = index_entries.groupBy(
        "archive", F.expr(f"offset DIV {bytes_per_split} AS split")
    ).agg(F.sort_array(F.collect_set(F.struct("offset", "length"))).alias("members"))
    partitioned_splits = repartition_per_file(materialize(splits), "archive", "split")
    return partitioned_splits.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to indexed archives and return each page's record metadata."""
    staging_folder = new_folder(spark, "warc-streams")
    folder = output_dir or new_folder(spark, "warc")
    write_archives(read_corpus_table(spark, data_dir, "pages"), staging_folder, level=1)
    if (
        failure := normalise_archives(spark, staging_folder, folder)
        .where("error IS NOT NULL")
        .first()
    ):
        raise OSError(f"{staging_folder}/{failure.archive} is damaged. {failure.error}")
    return read_records(read_index(spark, folder), folder).drop("payload")
