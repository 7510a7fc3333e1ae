"""Read and write a corpus as flat token id files that can be memory-mapped for training.

The corpus is range-partitioned into parts by ascending ``doc_id``. All numbers are little-endian.

    part-<n>.bin    concatenated token ids of the part's documents, as uint16 or uint32
    part-<n>.idx    each document's start offset, followed by the final end offset, as uint64
    part-<n>.arrow  the ``doc_id`` of each document, as an Arrow IPC file
    manifest/       one Parquet row per part; ``base`` is the token count of all preceding parts

The manifest is written last, so its presence marks the output as complete.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cryoledger.llm.encoding import Encoder, distribute_encoder
from cryoledger.llm.storage import (
    TaskFileSystem,
    prepare_output_folder,
    repartition_per_file,
)
from cryoledger.llm.tables import read_corpus_table, sanitize_text
from cryoledger.operators.sizing import shuffle_partitions, source_bytes
from cryoledger.sources.filesystem import Folder
from cryoledger.workspace import new_folder

_IDS_PER_BATCH = 2**21
_PART_STATS_SCHEMA = "part bigint, id_type string, n_documents bigint, n_tokens bigint"


class TokenPartReader:
    """Random-access reader for one part's documents. Reads from a mounted folder are zero-copy."""

    def __init__(self, folder_uri: str, part: int, id_type: str):
        task_fs = TaskFileSystem(folder_uri)
        name = _part_name(part)
        self._ids = task_fs.open(f"{name}.bin")
        self._id_type = np.dtype(id_type)
        self.offsets = np.frombuffer(task_fs.open(f"{name}.idx").read_buffer(), "<i8")
        self.doc_ids = pa.ipc.open_file(task_fs.open(f"{name}.arrow")).read_all()[
            "doc_id"
        ]

    def ids(self, start_doc: int, end_doc: int) -> np.ndarray:
        """Return the concatenated token ids of this part's documents ``[start_doc, end_doc)``."""
        start_byte, end_byte = (
            self.offsets[[start_doc, end_doc]] * self._id_type.itemsize
        ).tolist()
        self._ids.seek(start_byte)
        return np.frombuffer(
            self._ids.read_buffer(end_byte - start_byte), self._id_type
        )


def _part_name(part: int) -> str:
    return f"part-{part:06d}"


def _default_num_parts(docs: DataFrame) -> int:
    """Use one part per input split, or per shuffle partition if there are no input files."""
    spark = docs.sparkSession
    if not docs.inputFiles():
        return shuffle_partitions(spark)
    num_splits = source_bytes(docs) // spark._jconf.filesMaxPartitionBytes() + 1
    return max(num_splits, spark.sparkContext.defaultParallelism)


def _write_part(
    task_fs: TaskFileSystem,
    part: int,
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    end_id: int,
) -> dict:
    id_type = "<u2" if max(encoder.largest_id, end_id) < 2**16 else "<u4"
    name = _part_name(part)
    num_documents = 0
    num_tokens = 0
    with (
        task_fs.create(f"{name}.bin") as token_file,
        task_fs.create(f"{name}.idx") as offset_file,
        task_fs.create(f"{name}.arrow") as doc_id_file,
        pa.ipc.new_file(
            doc_id_file, pa.schema({"doc_id": pa.int64()})
        ) as doc_id_writer,
    ):
        offset_file.write(bytes(8))
        for batch in batches:
            doc_id_writer.write(pa.record_batch({"doc_id": batch["doc_id"]}))
            num_documents += batch.num_rows
            for _, ids, lengths in encoder.encode(batch["text"]):
                token_file.write(
                    np.insert(ids.astype(id_type), np.cumsum(lengths), end_id).tobytes()
                )
                offset_file.write(
                    (num_tokens + np.cumsum(lengths + 1)).astype("<u8").tobytes()
                )
                num_tokens += len(ids) + len(lengths)
    return {
        "part": part,
        "id_type": id_type,
        "n_documents": num_documents,
        "n_tokens": num_tokens,
    }


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary_path: str | None = None,
    end_id: int = 0,
    num_parts: int | None = None,
    special_as_text: bool = False,
) -> None:
    """Encode each ``text`` in full, append ``end_id`` and write the ids to the empty ``folder``.

    Documents are sorted by ``doc_id``, nulls last, with ties broken by a hash of the text.
    Duplicate rows are preserved, and null or empty text is written as just ``end_id``. Other
    columns are ignored. Empty input gives an empty manifest. With ``special_as_text``, special
    token strings in the input are encoded as ordinary text.
    """
    spark = docs.sparkSession
    uri = prepare_output_folder(spark, folder)
    get_encoder = distribute_encoder(spark, vocabulary_path, special_as_text)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            part = TaskContext.get().partitionId()
            stats = _write_part(
                TaskFileSystem(uri),
                part,
                chain([first_batch], batches),
                get_encoder(),
                end_id,
            )
            yield pa.RecordBatch.from_pylist([stats])

    # The input partition id is the last sort key, so a long run of duplicates can span parts.
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
    part_stats = (
        docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(num_parts or _default_num_parts(docs), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
        .mapInArrow(write_partition, _PART_STATS_SCHEMA)
    )
    earlier_parts_window = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    base_offset = F.zeroifnull(F.sum("n_tokens").over(earlier_parts_window))
    part_stats.withColumn("base", base_offset).write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, its corpus offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed``, a binary value of little-endian uint32 ids.
    """
    uri = Folder(spark, folder).uri

    def read_part(part: TokenPartReader, base_offset: int) -> Iterator[pa.RecordBatch]:
        batch_starts = np.flatnonzero(
            np.diff(part.offsets[:-1] // _IDS_PER_BATCH, prepend=-1)
        ).tolist()
        for start_doc, end_doc in zip(
            batch_starts, [*batch_starts[1:], len(part.doc_ids)]
        ):
            offsets = part.offsets[start_doc : end_doc + 1]
            ids = part.ids(start_doc, end_doc)
            batch_offsets = (offsets - offsets[0]).astype(np.int32)
            if packed:
                buffers = [
                    None,
                    pa.py_buffer(4 * batch_offsets),
                    pa.py_buffer(ids.astype("<u4")),
                ]
                values = pa.Array.from_buffers(
                    pa.binary(), end_doc - start_doc, buffers
                )
            else:
                values = pa.ListArray.from_arrays(batch_offsets, ids.astype(np.int64))
            yield pa.record_batch(
                {
                    "doc_id": part.doc_ids[start_doc:end_doc].combine_chunks(),
                    "start": base_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": values,
                }
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from read_part(
                TokenPartReader(uri, entry["part"], entry["id_type"]), entry["base"]
            )

    manifest = spark.read.schema(f"{_PART_STATS_SCHEMA}, base bigint").parquet(
        f"{folder}/manifest"
    )
    id_type = "binary" if packed else "array<bigint>"
    return repartition_per_file(manifest, "part").mapInArrow(
        read_partition, f"doc_id bigint, start bigint, n_tokens bigint, ids {id_type}"
    )


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Write all documents as token files and return their stored offsets, lengths and checksums."""
    folder = output_dir or new_folder(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), folder, vocabulary_path
    )
    stored_docs = read_token_files(spark, folder, packed=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
