"""The study protocol: labels, code books, processing types and look-back periods."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

# Disease registries, keyed by the letter that identifies their exports.
REGISTRIES = {"p": "Prostate", "r": "Renal", "b": "Bladder", "t": "Testicular"}
DISEASES = tuple(REGISTRIES.values())
CONTROL = "Control"

# Consent workbook sheets that contain active entries, one per clinic.
CLINIC_SHEETS = ("Clinic A", "Clinic B", "Clinic C")

# Code-to-label mappings for the consent log, keyed by column.
CODE_BOOKS = {
    "cancer_type": {
        0: "Control",
        1: "Prostate",
        2: "Renal",
        3: "Bladder",
        4: "Testicular",
    },
    "consent_to_biorepository": {
        0: "No",
        1: "Yes",
        2: "Re-Approach",
        3: "No_SeeComment",
    },
    "consent_to_blood": {0: "No", 1: "Yes"},
    "medical_oncologist": {1: "Doctor1", 2: "Doctor2", 3: "Doctor3", 4: "Doctor4"},
}

# Placeholder consent value for a scheduled name that is missing from the consent log.
NOT_TRACKED = "NotFoundInCRT"

# Standard processing types, keyed by their column name in pivot tables.
PROCESSING_TYPES = {
    "whole_blood": "Whole Blood (for DNA)",
    "plasma": "Plasma",
    "serum": "Serum",
    "pax": "PAX",
    "pbmc": "PBMC",
}

# Other accepted spellings of the standard processing types.
TYPE_SYNONYMS = {
    "PBMC/DNA": "PBMC",
    "PBMCs": "PBMC",
    "PAXgene": "PAX",
    "RNA (Tempus or PAXgene)": "PAX",
}

# Millilitres of blood taken for one draw of each processing type.
DRAW_VOLUMES_ML = {
    "Plasma": 10.0,
    "Serum": 6.0,
    "Whole Blood (for DNA)": 0.0,
    "PAX": 2.5,
    "PBMC": 42.0,
}

# Eight-week rolling window for summing a donor's draw volume.
DONATION_WINDOW_DAYS = 56

# Maximum volume per donor that the clinic worklist allows within the window. Set it to the limit
# in the study's ethics approval.
DONATION_LIMIT_ML = 50.0

# Look-back period for the weekly meeting's enrolment tables.
RECENT_ACCRUAL_DAYS = 200

# A note containing this text marks a tube as removed from the freezer.
UNAVAILABLE_MARKER = "Not Available"

SLOTS_PER_BOX = 81


@dataclass(frozen=True)
class SiteProtocol:
    """Site-specific clinic sheets and ``labels``, each of which replaces an entire code book."""

    clinic_sheets: Sequence[str] = CLINIC_SHEETS
    labels: Mapping[str, Mapping[int, str]] = field(default_factory=dict)

    def __post_init__(self):
        if unknown := self.labels.keys() - CODE_BOOKS.keys():
            raise ValueError(f"The consent log has no coded columns {sorted(unknown)}.")
        if isinstance(self.clinic_sheets, str) or not self.clinic_sheets:
            raise ValueError("clinic_sheets must be a list of one or more sheet names.")

    @property
    def code_books(self) -> dict[str, Mapping[int, str]]:
        return {**CODE_BOOKS, **self.labels}

    @classmethod
    def from_json(cls, text: str) -> "SiteProtocol":
        """Parse ``{"clinic_sheets": [...], "labels": {"medical_oncologist": {"1": "Ash"}}}``."""
        config = json.loads(text)
        labels = {
            column: {int(code): label for code, label in code_book.items()}
            for column, code_book in config.pop("labels", {}).items()
        }
        return cls(**config, labels=labels)
