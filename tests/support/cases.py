"""Helpers for building source rows in test cases. All people are fictional."""

from tests.support.tables import records

NO, YES, ASK_AGAIN = "0", "1", "2"
CONTROL = "0"
PROSTATE = "1"
RENAL = "2"
BLADDER = "3"
UNAVAILABLE_NOTE = "Thawed, Not Available"


def make_consent_entries(*rows: tuple) -> list[dict]:
    """Build entries from ``(pid, visit, storage consent, blood consent)``; patient 1 is named ``P 1``."""
    return [
        row | {"sheet": "Clinic A", "first_name": "P", "last_name": str(row["pid"])}
        for row in records(
            "pid initial_visit consent_to_biorepository consent_to_blood", *rows
        )
    ]


def make_enrolled_entries(*rows: tuple) -> list[dict]:
    """Build entries with full consent from ``(pid, visit, cancer type)``."""
    return [
        make_consent_entries((pid, visit_date, YES, YES))[0]
        | {"cancer_type": cancer_type}
        for pid, visit_date, cancer_type in rows
    ]


def draws(*rows: tuple) -> list[dict]:
    """Build draw records from ``(pid, raw collection date, processing type)``."""
    return records("pid collection_date proc_type", *rows)


def make_patients(columns: str, *rows: tuple) -> list[dict]:
    """Build patient identity rows, defaulting to the prostate registry unless ``columns`` includes ``registry``."""
    return [{"registry": "p"} | row for row in records(columns, *rows)]


def make_slots(columns: str, *rows: tuple) -> list[dict]:
    """Build freezer slot rows, defaulting to box A unless ``columns`` includes ``box``."""
    return [{"box": "A"} | row for row in records(columns, *rows)]


def make_site_files(**contents: str) -> list[dict]:
    """Build CSV file rows for site 1, using keyword names as file stems and IDs starting at 1."""
    rows = (
        (file_id, 1, f"{stem}.csv", text)
        for file_id, (stem, text) in enumerate(contents.items(), 1)
    )
    return records("file_id site_id file_name file_text", *rows)
