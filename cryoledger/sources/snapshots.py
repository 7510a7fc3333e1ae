"""Versioned Parquet tables that are published atomically.

::

    <store>/<table>/<release>/part-*.parquet    one folder per version of a table
    <store>/_published/<release>                commit marker, written last

Readers use a table's latest published version. A failed job leaves only uncommitted folders
that readers ignore, and a query that is still reading the previous version can finish.
"""

import json
import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cryoledger.operators.validation import ValidationResult, RejectedInputError
from cryoledger.sources.filesystem import Folder
from cryoledger.workspace import run_concurrently

log = logging.getLogger(__name__)

_PUBLISHED = "_published"
_SCHEMA_FILE = "_schema.json"


def new_version() -> str:
    """Generate a unique version ID that sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class SnapshotStore:
    """A store of published table snapshots under one root folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def has(self, name: str) -> bool:
        return self._current_version(name) is not None

    def location(self, name: str) -> str:
        """Return the Parquet path of the table's current version, for use by external tools."""
        return self.folder / f"{name}/{self._required_version(name)}"

    def read(self, name: str) -> DataFrame:
        """Read the latest published version of a table."""
        return self.read_version(name, self._required_version(name))

    def read_together(self, *names: str) -> list[DataFrame]:
        """Read a consistent snapshot of several tables, even during a concurrent publish."""
        published = set(self.folder.names_in(_PUBLISHED))
        return [
            self.read_version(name, self._required_version(name, published))
            for name in names
        ]

    def read_version(self, name: str, version: str) -> DataFrame:
        """Read a version using its stored schema, so empty partitioned tables are readable too."""
        schema_json = self.folder.read_text(f"{name}/{version}/{_SCHEMA_FILE}")
        schema = StructType.fromJson(json.loads(schema_json))
        return self.spark.read.schema(schema).parquet(self.folder / f"{name}/{version}")

    def superseded(self, name: str) -> list[str]:
        """Return the paths of older versions, which the store's retention policy may expire."""
        current = self._required_version(name)
        older = (version for version in self.folder.names_in(name) if version < current)
        return [self.folder / f"{name}/{version}" for version in older]

    @contextmanager
    def release(self, strict: bool = False) -> Iterator["Release"]:
        """Atomically publish all tables written in the block, unless the block raises."""
        release = Release(self, strict)
        yield release
        self.folder.create(f"{_PUBLISHED}/{release.version}")

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish a new version of one table and read it back."""
        with self.release() as release:
            return release.write(name, df, partition_by)

    def report(self, name: str, issues: DataFrame) -> None:
        """Publish a table of data quality issues, and log a warning if it is not empty."""
        with self.release() as release:
            release.quarantine(name, issues)

    def _current_version(
        self, name: str, published: set[str] | None = None
    ) -> str | None:
        versions = self.folder.names_in(name)
        if published is not None:
            return max(published.intersection(versions), default=None)
        return next(
            (v for v in reversed(versions) if self.folder.has(f"{_PUBLISHED}/{v}")),
            None,
        )

    def _required_version(self, name: str, published: set[str] | None = None) -> str:
        version = self._current_version(name, published)
        if version is None:
            raise FileNotFoundError(
                f"No table {name!r} is published in {self.folder.path}."
            )
        return version


class Release:
    """A set of staged table versions, invisible to readers until the release is published."""

    def __init__(self, store: SnapshotStore, strict: bool):
        self.store = store
        self.strict = strict
        self.version = new_version()

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and read it back, with any partition columns last."""
        df.write.parquet(self._path(name), partitionBy=list(partition_by) or None)
        self.store.folder.create(
            f"{name}/{self.version}/{_SCHEMA_FILE}", df.schema.json()
        )
        return self.store.read_version(name, self.version)

    def quarantine(self, name: str, rejected: DataFrame) -> None:
        """Write rejected rows. If there are any, raise in strict mode; otherwise log a warning."""
        observation = Observation()
        self.write(name, rejected.observe(observation, F.count("*").alias("rows")))
        if row_count := observation.get["rows"]:
            message = f"{name} lists {row_count} problem(s): {self._path(name)}"
            if self.strict:
                raise RejectedInputError(message)
            log.warning(message)

    def write_checked(self, name: str, result: ValidationResult) -> DataFrame:
        """Write accepted rows to ``name`` and rejected rows to ``<name>_rejects``."""
        stored, _ = run_concurrently(
            self.store.spark,
            lambda: self.write(name, result.accepted),
            lambda: self.quarantine(f"{name}_rejects", result.rejected),
        )
        return stored

    def _path(self, name: str) -> str:
        return self.store.folder / f"{name}/{self.version}"
