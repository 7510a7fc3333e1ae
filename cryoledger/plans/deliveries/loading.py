"""Load site files into tables that match the schemas of the biobank's source tables.

Every accepted and rejected row carries its lineage: the source site, file and record.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cryoledger.operators.validation import ValidationResult
from cryoledger.plans.deliveries import layouts
from cryoledger.protocol import SiteProtocol
from cryoledger.sources.csv_files import explode_records, read_chunks
from cryoledger.sources.records import conform, collect_extra_fields
from cryoledger.sources.snapshots import Release
from cryoledger.sources.workbooks import (
    decode_workbooks,
    get_rejected_workbooks,
    extract_sheet_records,
)
from cryoledger.workspace import materialize, run_concurrently


def parse_files(csv_files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse the CSV files with the given names into chunks of records."""
    return read_chunks(layouts.select_files_by_name(csv_files, names))


def _extract_registry_records(pieces: DataFrame, names: Sequence[str]) -> DataFrame:
    matching_chunks = pieces.filter(F.col("file_name").isin(*names))
    return explode_records(
        matching_chunks.withColumn("registry", layouts.file_letter())
    )


def registry_patients(pieces: DataFrame) -> ValidationResult:
    """Validate parsed identity records, preserving extra columns in ``further_columns``."""
    records = _extract_registry_records(pieces, layouts.ID_KEY_FILES)
    extra_fields = collect_extra_fields(
        [field.header for field in layouts.ID_KEY_LAYOUT]
    )
    return conform(
        records.withColumn("further_columns", extra_fields), layouts.ID_KEY_LAYOUT
    )


def extract_extra_identity_fields(pieces: DataFrame) -> DataFrame:
    """Return one row per accepted identity record and non-required header in its file."""
    records = _extract_registry_records(pieces, layouts.ID_KEY_FILES)
    with_extras = records.withColumn(
        "extras", collect_extra_fields(layouts.REQUIRED_ID_KEY_HEADERS)
    )
    return conform(with_extras, layouts.ID_KEY_LAYOUT).accepted.selectExpr(
        "site_id",
        "registry",
        "pid",
        "file_id",
        "record_no",
        "explode(extras) AS (header, cell)",
    )


def blood_draws(pieces: DataFrame) -> ValidationResult:
    """Validate draw records, leaving collection dates and processing types as raw strings."""
    return conform(
        _extract_registry_records(pieces, layouts.DRAW_FILES), layouts.DRAW_LAYOUT
    )


def decode_consent_books(
    workbook_files: DataFrame, sheets: Sequence[str] | None
) -> DataFrame:
    """Decode the given sheets of the consent workbooks, or all sheets if ``sheets`` is None."""
    workbooks = workbook_files.filter(F.col("file_name") == layouts.CONSENT_BOOK)
    return decode_workbooks(workbooks, sheets)


def decode_freezer_books(
    workbook_files: DataFrame, verdicts_only: bool = False
) -> DataFrame:
    """Decode all freezer workbook sheets, or only check readability if ``verdicts_only`` is set."""
    workbooks = workbook_files.filter(F.col("file_name") == layouts.FREEZER_BOOK)
    return decode_workbooks(workbooks, () if verdicts_only else None)


def consent_log(consent_books: DataFrame) -> ValidationResult:
    """Validate clinic sheet records from decoded consent workbooks, keeping their raw codes."""
    return conform(extract_sheet_records(consent_books), layouts.CONSENT_LAYOUT)


def box_slots(freezer_books: DataFrame) -> ValidationResult:
    """Validate records from decoded freezer workbooks, using each sheet name as the box name."""
    position = layouts.AVAILABILITY_POSITION
    availability_note = F.when(
        F.isnull(F.get("headers", position)), F.get("fields", position)
    )
    records = extract_sheet_records(freezer_books).withColumnRenamed("sheet", "box")
    return conform(
        records.withColumn("availability_note", availability_note),
        layouts.FREEZER_LAYOUT,
    )


@dataclass(frozen=True)
class Loader:
    """Loads delivered files from the source table ``files`` into the target table ``name``."""

    name: str
    files: str
    decode: Callable[[DataFrame], DataFrame]
    read: Callable[[DataFrame], ValidationResult]

    def write(self, release: Release, files: DataFrame) -> DataFrame:
        """Decode the files once, write the target and quarantine tables, and return the target."""
        decoded = materialize(self.decode(files))
        write_tasks = [partial(release.write_checked, self.name, self.read(decoded))]
        if self.files == "workbook_files":
            rejected = get_rejected_workbooks(decoded)
            write_tasks.append(
                partial(release.quarantine, f"{self.name}_rejected_files", rejected)
            )
        return run_concurrently(files.sparkSession, *write_tasks)[0]


def build_loaders(protocol: SiteProtocol) -> dict[str, Loader]:
    """Return the loaders, keyed by the source table that each one's output can replace."""
    parse_identities = partial(parse_files, names=layouts.ID_KEY_FILES)
    parse_draws = partial(parse_files, names=layouts.DRAW_FILES)
    decode_consents = partial(decode_consent_books, sheets=protocol.clinic_sheets)
    return {
        "registry_patients": Loader(
            "site_patients", "csv_files", parse_identities, registry_patients
        ),
        "blood_draws": Loader("site_draws", "csv_files", parse_draws, blood_draws),
        "consent_log": Loader(
            "site_consents", "workbook_files", decode_consents, consent_log
        ),
        "box_slots": Loader(
            "site_slots", "workbook_files", decode_freezer_books, box_slots
        ),
    }
