"""Access to a biobank's source tables and snapshot store."""

import hashlib
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cryoledger.functions.specimens import is_available
from cryoledger.operators.sizing import repartition_if_small
from cryoledger.operators.validation import ValidationResult
from cryoledger.plans.curation import rules
from cryoledger.plans.deliveries.loading import build_loaders
from cryoledger.protocol import SiteProtocol
from cryoledger.sources import site_folders
from cryoledger.sources.filesystem import Folder
from cryoledger.sources.snapshots import Release, SnapshotStore
from cryoledger.sources.tables import SCHEMAS, read_table
from cryoledger.workspace import get_application_folder, run_concurrently

PROTOCOL_FILE = "protocol.json"

_SNAPSHOT_SOURCES = {
    "id_key": "registry_patients",
    "tracking": "consent_log",
    "aliquots": "box_slots",
    "draws": "blood_draws",
}
_DELIVERY_SOURCES = ("csv_files.parquet", "workbook_files.parquet", site_folders.SITES)


class Biobank:
    """Provides access to the source tables in ``data_dir`` and the snapshots in ``store_dir``.

    Lookups and reports are served from the snapshots. Audits and analyses use cleaned views of
    the source tables, so they include data that has arrived since the last refresh.

    If ``store_dir`` is omitted, the store lives under this Spark application's checkpoint
    directory and is keyed by a fingerprint of the source tables, so it is never stale.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None = None,
        protocol: SiteProtocol | None = None,
    ):
        self.spark = spark
        self.data_dir = str(data_dir)
        self._store_dir = store_dir
        self._protocol = protocol

    @cached_property
    def protocol(self) -> SiteProtocol:
        """The caller's protocol, falling back to the one in ``data_dir``, then the default."""
        if self._protocol is None and self._data_folder.has(PROTOCOL_FILE):
            return SiteProtocol.from_json(self._data_folder.read_text(PROTOCOL_FILE))
        return self._protocol or SiteProtocol()

    def table(self, name: str, strict: bool = False) -> DataFrame:
        """Read a source table, falling back to any site deliveries if it is missing."""
        if not self._data_folder.has(f"{name}.parquet"):
            if name in site_folders.READERS and self._data_folder.has(
                site_folders.SITES
            ):
                return site_folders.READERS[name](self.spark, self.data_dir)
            if name in _SNAPSHOT_SOURCES.values() and any(
                map(self._data_folder.has, _DELIVERY_SOURCES)
            ):
                return self.ingest(name, strict).to(StructType.fromDDL(SCHEMAS[name]))
        return read_table(self.spark, self.data_dir, name)

    def ingest(self, name: str, strict: bool = False) -> DataFrame:
        """Load and publish the delivered files that correspond to the source table ``name``."""
        loader = build_loaders(self.protocol)[name]
        with self.store.release(strict) as release:
            return loader.write(release, self.table(loader.files))

    def id_key(self) -> DataFrame:
        """Build the identity key from the current registry data."""
        return rules.build_identity_key(self.table("registry_patients"))

    def consent_entries(self) -> DataFrame:
        """Return the cleaned consent entries before the MRN join, which can duplicate rows."""
        return rules.clean_consent_log(
            self.table("consent_log"), self.protocol
        ).accepted

    def draws(self) -> DataFrame:
        """Return the cleaned draws, including their registry and entry timestamp."""
        return rules.clean_draws(self.table("blood_draws")).accepted

    def filled_slots(self) -> DataFrame:
        """Return every tube recorded on the freezer sheets, regardless of availability."""
        return self.table("box_slots").filter("pid IS NOT NULL")

    def available_aliquots(self) -> DataFrame:
        """Return the tubes that are still in the freezer."""
        return self.filled_slots().filter(is_available())

    @cached_property
    def store(self) -> SnapshotStore:
        return SnapshotStore(
            self.spark, self._store_dir or self._application_store_dir()
        )

    def snapshot(self, name: str) -> DataFrame:
        """Read a single snapshot. See `snapshots`."""
        return self.snapshots(name)[0]

    def snapshots(self, *names: str) -> list[DataFrame]:
        """Read the named snapshots, first building any that are missing from the store."""
        if missing := [name for name in names if not self.store.has(name)]:
            self.rebuild(*missing)
        return self.store.read_together(*names)

    def rebuild(self, *names: str, strict: bool = False) -> None:
        """Rebuild the named snapshots from the source tables and publish them atomically.

        Patients are matched against the stored identity key, unless that is rebuilt too. With
        ``strict``, any rejected row fails the job and leaves all snapshots unchanged.
        """
        if unknown := set(names) - set(_SNAPSHOT_SOURCES):
            raise ValueError(f"No source table gives the snapshots {sorted(unknown)}.")
        with self.store.release(strict) as release:
            id_key = None
            if "id_key" in names:
                patients = self.table("registry_patients", strict)
                id_key = release.write("id_key", rules.build_identity_key(patients))
            elif {"tracking", "aliquots"} & set(names):
                id_key = self.snapshot("id_key")
            remaining_names = [name for name in names if name != "id_key"]
            run_concurrently(
                self.spark,
                *(partial(self._write, release, n, id_key) for n in remaining_names),
            )

    def _write(self, release: Release, name: str, id_key: DataFrame | None) -> None:
        source = self.table(_SNAPSHOT_SOURCES[name], release.strict)
        if name == "aliquots":
            release.write(
                name, rules.aliquot_table(repartition_if_small(source), id_key)
            )
        elif name == "tracking":
            entries, rejected = rules.clean_consent_log(source, self.protocol)
            release.write_checked(
                name,
                ValidationResult(rules.build_tracking_table(entries, id_key), rejected),
            )
        else:
            draws, rejected = rules.clean_draws(source)
            release.write_checked(
                name, ValidationResult(draws.select(*rules.DRAW_COLUMNS), rejected)
            )

    @cached_property
    def _data_folder(self) -> Folder:
        return Folder(self.spark, self.data_dir)

    def _application_store_dir(self) -> str:
        sources = [f"{table}.parquet" for table in _SNAPSHOT_SOURCES.values()]
        source_versions = [
            self._data_folder.stamp(name) for name in (*sources, *_DELIVERY_SOURCES)
        ]
        inputs = (self._data_folder.path, source_versions, self.protocol)
        fingerprint = hashlib.sha256(repr(inputs).encode()).hexdigest()
        return f"{get_application_folder(self.spark)}/store-{fingerprint[:16]}"
