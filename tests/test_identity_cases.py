"""Tests for identity and lookup jobs with hand-computed expected rows. All patients are synthetic."""

from datetime import date, datetime

from tests.support.cases import UNAVAILABLE_NOTE, draws, make_patients, make_slots
from tests.support.tables import to_multiset, records

REQUEST_COLUMNS = "request_id id_kind pid id_text"


def test_mrn_as_number_normalizes_equivalent_formats(run):
    equivalent_mrns = ["0042", "42 ", "+42.00"]
    invalid_mrns = ["pending", "42.", "4e1", "42\t", "1" * 19]
    patients = make_patients(
        "mrn",
        *((mrn,) for mrn in [*equivalent_mrns, *equivalent_mrns, *invalid_mrns, None]),
    )
    assert to_multiset(run("mrn_as_number", registry_patients=patients)) == to_multiset(
        [(mrn, 42, "42", 3) for mrn in equivalent_mrns]
        + [(mrn, None, None, None) for mrn in invalid_mrns]
    )


def test_identity_conflicts_ignore_nulls_but_flag_placeholders_and_duplicates(run):
    patients = make_patients(
        "pid mrn first_name last_name",
        *[
            (1, "pending", "Al", "Ash"),
            (2, "pending", "Al", None),
            (3, None, "Al", "Ash"),
        ],
        *[(4, "7", "Bo", "Birch")] * 2,
        *[(5, "07", "Al", None), (6, None, "al", "Ash"), (None, "07", "al", "Ash")],
    )
    assert to_multiset(
        run("identity_conflicts", registry_patients=patients)
    ) == to_multiset(
        [(1, 1, 1, 2, 2), (2, 1, 1, 2, 0), (3, 1, 0, 0, 2), (4, 2, 1, 1, 1)]
    )


def test_master_record_fields_are_chosen_by_vote_over_distinct_rows(run):
    patients = make_patients(
        "pid mrn first_name last_name birth_date",
        *[(1, "000000042", "Zed", "Ash", date(1950, 1, 1))] * 3,
        (2, "000000042", "Bo", "Birch", date(1960, 1, 1)),
        (3, "000000042", "Al", None, date(1960, 1, 1)),
    )
    blood_draws = draws(*((pid, None, None) for pid in (2, 2, 3, 9, None)))
    merged_df = run(
        "merge_duplicate_patients", registry_patients=patients, blood_draws=blood_draws
    )
    assert merged_df.collect() == [
        (1, 3, 42, "Bo", "Birch", date(1960, 1, 1), None, 0, 3, 0, 0)
    ]


def test_name_lookup_matches_unrequested_name_combinations_across_lines(run):
    tables = {
        "registry_patients": make_patients(
            "pid first_name last_name",
            *[(1, "Al", "Ash")] * 2,
            *[
                (2, "Al", "Birch"),
                (None, "Bo", "Birch"),
                (3, "al", "Ash"),
                (4, "Al", None),
            ],
        ),
        "lookup_requests": records(
            REQUEST_COLUMNS,
            *[(1, "Names", None, "Al Ash\nAl Ash"), (1, "Names", None, "Bo Birch")],
            (2, "names", None, "Al Ash"),
        ),
    }
    assert to_multiset(run("resolve_by_names", **tables)) == to_multiset(
        [*[(1, "Al", "Ash", 1)] * 2, (1, "Al", "Birch", 2), (1, "Bo", "Birch", None)]
    )
    assert to_multiset(run("resolve_by_name_pairs", **tables)) == to_multiset(
        [(1, 1, True, 2), (1, 2, False, 0)]
    )


def test_aliquot_detail_deduplicates_requested_patients_and_sorts_null_dates_last(run):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 1, 1, 9)
    detail_df = run(
        "aliquot_detail",
        registry_patients=make_patients(
            "pid mrn first_name last_name", (1, "123456789", "Al", "Ash")
        ),
        lookup_requests=records(
            REQUEST_COLUMNS,
            *[
                (7, "PID", 1, None),
                (7, "MRN", None, "123456789"),
                (7, "Names", None, "Al Ash"),
            ],
            *[(7, "PID", 2, None), (7, "pid", 3, None), (8, "PID", None, None)],
        ),
        box_slots=make_slots(
            "pid collection_date availability_note",
            *[
                (1, None, None),
                (1, late, UNAVAILABLE_NOTE),
                (1, early, None),
                (1, early, None),
            ],
            *[(2, early, None), (3, early, None), (None, early, None)],
        ),
    )
    assert to_multiset(
        detail_df.select("request_id", "sort_rank", "last_name", "collection_date")
    ) == to_multiset(
        [
            *[(7, 1, "Ash", early)] * 2,
            (7, 2, "Ash", late),
            (7, 3, "Ash", None),
            (7, 4, None, early),
        ]
    )


def test_coverage_audit_counts_rows_excluded_from_refresh(run):
    audit_df = run(
        "pid_coverage_audit",
        registry_patients=make_patients(
            "pid registry", (1, "x"), (2, "p"), (2, "p"), (None, "p")
        ),
        consent_log=records("pid sheet", (1, "Archive"), (3, "Clinic A")),
        blood_draws=draws((3, None, None), (4, "never", None)),
        box_slots=make_slots("pid", (4,), (4,), (None,)),
        mets_findings=records("pid", (1,), (5,)),
    )
    assert to_multiset(audit_df) == to_multiset(
        [(2, 2, 0, 0, 0, 0), (3, 0, 1, 1, 0, 0), (4, 0, 0, 1, 2, 0), (5, 0, 0, 0, 0, 1)]
    )
