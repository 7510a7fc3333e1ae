"""Expected file names and schemas for site deliveries."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cryoledger.functions.parsing import decimal_number, timestamp, whole_number
from cryoledger.operators.sizing import repartition_if_small
from cryoledger.protocol import REGISTRIES
from cryoledger.sources.records import Field

# The full exports: patients, diagnoses, visits and specimens.
EXPORTS = ("p", "d", "v", "s")

ID_KEY_FILES = tuple(f"id_key_{letter}.csv" for letter in REGISTRIES)
DRAW_FILES = tuple(f"draws_{letter}.csv" for letter in REGISTRIES)
METS_FILES = tuple(f"mets_{letter}.csv" for letter in REGISTRIES)
EXPORT_FILES = tuple(f"export_{letter}.csv" for letter in EXPORTS)
CSV_FILES = (*ID_KEY_FILES, *DRAW_FILES, *METS_FILES, *EXPORT_FILES)
CONSENT_BOOK = "tracking.xlsx"
FREEZER_BOOK = "aliquots.xlsm"

ID_KEY_LAYOUT = (
    Field("pid", "PID", whole_number),
    Field("mrn", "MRN"),
    Field("first_name", "FirstName"),
    Field("last_name", "LastName"),
    Field(
        "birth_date", "BirthDate", lambda text: F.to_date(timestamp(text)), lenient=True
    ),
    Field("sex", "Sex"),
)
DRAW_LAYOUT = (
    Field("pid", "PID", whole_number),
    Field("vid", "VID"),
    Field("sp_id", "SpID"),
    Field("collection_date", "CollectionDate"),
    Field("proc_type", "ProcType"),
    Field("entered_at", "EnteredAt", timestamp, lenient=True),
)
CONSENT_LAYOUT = (
    Field("pid", "PID", whole_number),
    Field("first_name", "FirstName"),
    Field("last_name", "LastName"),
    Field("initial_visit", "InitialVisit", timestamp),
    Field("cancer_type", "CancerType"),
    Field("consent_to_biorepository", "ConsentToBiorepository"),
    Field("consent_to_blood", "ConsentToBlood"),
    Field("most_recent_blood", "MostRecentBlood"),
    Field("medical_oncologist", "MedicalOncologist"),
    Field("consented_by", "ConsentedBy"),
)
FREEZER_LAYOUT = (
    Field("pid", "PID", whole_number),
    Field("specimen_id", "SpecimenID"),
    Field("disease_db", "DiseaseDB"),
    Field("collection_date", "CollectionDate", timestamp),
    Field("processing_type", "ProcessingType"),
    Field("volume_ml", "Volume(mL)", decimal_number),
    Field("draw_time", "DrawTime"),
    Field("freeze_time", "FreezeTime"),
    Field("box_position", "Position"),
    Field("processor", "Processor"),
    Field("comment_text", "Comment:"),
)

# Staff mark a tube as unavailable in the twelfth column of a box sheet, which has no header.
AVAILABILITY_POSITION = 11

# A file missing any of its required headers is reported as incomplete.
REQUIRED_ID_KEY_HEADERS = ("PID", "MRN", "FirstName", "LastName")
REQUIRED_DRAW_HEADERS = ("PID", "VID", "SpID", "CollectionDate", "ProcType")


def select_files_by_name(files: DataFrame, names: Iterable[str]) -> DataFrame:
    """Filter delivered files by exact name, repartitioning small inputs for parallel parsing."""
    return repartition_if_small(files.filter(F.col("file_name").isin(*names)))


def file_letter() -> Column:
    """Extract the registry or export letter from a file name such as ``draws_p.csv``."""
    return F.substring("file_name", -len("x.csv"), 1)
