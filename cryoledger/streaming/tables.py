"""Parquet tables with exactly-once micro-batch writes.

::

    <table>/<batch>.<attempt>.<kind>/part-*.parquet
    <table>/_committed/<batch>.<attempt>.<kind>       commit marker, written last

Spark replays the last batch after an interruption. The replay reads the table as it was before
that batch, and its output directory supersedes the earlier attempt's.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cryoledger.operators.prefilter import prefilter_by_keys
from cryoledger.operators.projection import union_by_name
from cryoledger.operators.skipping import key_bucket, prune_pages, write_sorted
from cryoledger.sources.filesystem import Folder
from cryoledger.sources.snapshots import new_version

_COMMITTED = "_committed"

# A part holds either one batch's changes or the compacted changes since the batch in its suffix.
_CHANGES, _SINCE = "changes", "since-"


class _BatchTable:
    """Tracks a table's committed parts. An instance does not see other writers' later commits."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        sort_by: str | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._sort_by = sort_by
        self._committed = self._folder.names_in(_COMMITTED)

    def _commit(self, df: DataFrame, batch_id: int, kind: str) -> str:
        part = f"{batch_id:012d}.{new_version()}.{kind}"
        if self._sort_by:
            write_sorted(df, self._sort_by, self._folder / part)
        else:
            df.write.parquet(self._folder / part)
        self._folder.create(f"{_COMMITTED}/{part}")
        self._committed.append(part)
        return part

    def _parts(self, before_batch: int | None = None) -> list[str]:
        """Return the latest committed attempt of each batch, oldest batch first."""
        latest = {_parse_batch_id(part): part for part in self._committed}
        return [
            part
            for n, part in latest.items()
            if before_batch is None or n < before_batch
        ]

    def _read(self, parts: Sequence[str]) -> DataFrame:
        paths = [self._folder / part for part in parts]
        return self._spark.read.schema(self._schema).parquet(*paths)


class AppendTable(_BatchTable):
    """An append-only table."""

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and return its rows, read back from storage."""
        return self._read([self._commit(df, batch_id, _CHANGES)])

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read the current table, or its state before ``before_batch`` if given."""
        return self._read(self._parts(before_batch))


class KeyedTable(_BatchTable):
    """A merge-on-read table with one row per key, updated by upserts.

    Each batch writes only its changed rows, which readers merge with the earlier parts. Once there
    are more than ``compact_every`` parts, the newest are compacted. A large old part is rewritten
    only when subsequent changes reach half its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_every: int = 20,
    ):
        schema_ddl = schema if isinstance(schema, str) else schema.toDDL()
        super().__init__(spark, path, f"{schema_ddl}, _bucket int", sort_by="_bucket")
        self._bucket = key_bucket(*keys).alias("_bucket")
        # Wrap the keys in a struct to make comparisons null-safe.
        self._key = F.struct(*keys).alias("_key")
        self._compact_every = compact_every

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. ``df`` must have at most one row per key."""
        new_part = self._commit(df.select("*", self._bucket), batch_id, _CHANGES)
        parts = [*self._live_parts(batch_id), new_part]
        if len(parts) > self._compact_every:
            self._merge_newest(parts, batch_id)

    def _merge_newest(self, parts: Sequence[str], batch_id: int) -> None:
        sizes = [self._folder.stamp(part)[0] for part in parts]
        eligible_indices = (
            i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])
        )
        parts_to_compact = parts[next(eligible_indices, len(parts) - 2) :]
        compacted_df = self._overlay(parts_to_compact).repartitionByRange("_bucket")
        self._commit(
            compacted_df,
            batch_id,
            f"{_SINCE}{_parse_first_batch_id(parts_to_compact[0])}",
        )

    def stored_rows(self, keys_df: DataFrame, batch_id: int) -> DataFrame:
        """Look up the rows for the keys in ``keys_df``, as they were before ``batch_id``.

        Small lookups read only the matching pages. Large ones scan the table without shuffling it.
        """
        versions = self._versions(self._live_parts(batch_id))
        pruned_df = prune_pages(versions, "_bucket", keys_df.select(self._bucket))
        candidates = prefilter_by_keys(pruned_df, keys_df.select(self._key))
        return _get_latest_rows(
            candidates.join(keys_df.select(self._key), "_key", "left_semi")
        ).drop("_bucket")

    def read(self) -> DataFrame:
        return self._overlay(self._live_parts()).drop("_bucket")

    def superseded(self) -> list[str]:
        """Return the directories no longer needed by readers or by a replay of the last batch."""
        last_batch = max(map(_parse_batch_id, self._committed), default=0)
        required_parts = {*self._live_parts(last_batch), *self._live_parts()}
        return [
            self._folder / part
            for part in self._committed
            if part not in required_parts
        ]

    def _live_parts(self, before_batch: int | None = None) -> list[str]:
        live_parts: list[str] = []
        for part in reversed(self._parts(before_batch)):
            if not live_parts or _parse_batch_id(part) < _parse_first_batch_id(
                live_parts[-1]
            ):
                live_parts.append(part)
        return live_parts[::-1]

    def _versions(self, parts: Sequence[str]) -> DataFrame:
        """Union ``parts``, adding each row's ``_key`` and its part's index as ``_version``."""
        dfs = [self._read([part]) for part in parts] or [self._read([])]
        versioned_dfs = (
            df.selectExpr("*", f"{i} AS _version") for i, df in enumerate(dfs)
        )
        return union_by_name(versioned_dfs).select("*", self._key)

    def _overlay(self, parts: Sequence[str]) -> DataFrame:
        """Merge parts by key, aggregating only the changes and anti-joining the large base part."""
        base_df = self._read(parts[:1])
        if len(parts) <= 1:
            return base_df
        changes_df = self._versions(parts[1:])
        unchanged_df = base_df.join(
            changes_df.select("_key"), self._key == F.col("_key"), "left_anti"
        )
        return unchanged_df.unionByName(_get_latest_rows(changes_df))


def _parse_batch_id(part: str) -> int:
    return int(part.split(".")[0])


def _parse_first_batch_id(part: str) -> int:
    kind = part.split(".")[-1]
    return (
        int(kind.removeprefix(_SINCE))
        if kind.startswith(_SINCE)
        else _parse_batch_id(part)
    )


def _get_latest_rows(versions: DataFrame) -> DataFrame:
    row = F.struct(*versions.drop("_key", "_version").columns)
    return (
        versions.groupBy("_key")
        .agg(F.max_by(row, "_version").alias("row"))
        .select("row.*")
    )
