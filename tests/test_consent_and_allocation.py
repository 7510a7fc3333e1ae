"""Hand-computed test cases for ties, nulls and boundary dates. All patient data is synthetic."""

from datetime import date, datetime

from tests.support.cases import ASK_AGAIN, NO, YES, make_consent_entries
from tests.support.tables import to_multiset, records

WINTER = datetime(2024, 1, 1)
SPRING = datetime(2024, 4, 1, 15)
CLINIC_DAY = date(2024, 7, 2)


def test_worklist_uses_consent_as_of_clinic_date(run):
    consent_log = make_consent_entries(
        *[(1, WINTER, NO, NO), (1, datetime(2025, 1, 1), YES, YES)],
        *[(2, WINTER, NO, NO), (2, WINTER, None, None)],
        *[(3, WINTER, YES, NO), (3, WINTER, ASK_AGAIN, YES)],
        *[(4, WINTER, NO, NO), (4, datetime(2024, 7, 2, 16), YES, YES)],
        *[(5, datetime(2024, 7, 3), YES, YES), (5, None, YES, YES)],
        *[(6, WINTER, YES, YES), (6, WINTER, YES, None)],
        (7, WINTER, YES, YES),
    )
    same_name_entries = make_consent_entries((8, WINTER, YES, YES), (9, WINTER, NO, NO))
    consent_log += [row | {"last_name": "Twin"} for row in same_name_entries]
    names = "P 1\nP 2\nP 3\nP 4\nP 5\nP 6\nP 7\n \r\nP Twin\nNever Asked"
    schedules = [
        (1, CLINIC_DAY, names),
        (2, date(2024, 6, 30), names),
        (3, None, names),
    ]
    worklist_df = run(
        "clinic_worklist",
        consent_log=consent_log,
        schedules=records("schedule_id clinic_date names_raw", *schedules),
        blood_draws=records(
            "pid collection_date proc_type", *[(7, "5/6/24", "Plasma")] * 5
        ),
    )
    assert to_multiset(
        worklist_df.select("line_no", "last_name", "pid", "ambiguous", "action")
    ) == to_multiset(
        [
            (1, "1", 1, False, "leave"),
            (2, "2", 2, False, "leave"),
            (3, "3", 3, False, "leave"),
            (4, "4", 4, False, "draw"),
            (5, "5", 5, False, "ask"),
            (6, "6", 6, False, "ask"),
            (7, "7", 7, False, "rest"),
            (9, "Twin", 8, True, "draw"),
            (9, "Twin", 9, True, "leave"),
            (10, "Asked", None, False, "identify"),
        ]
    )


def test_draws_without_consent(run):
    consent_log = make_consent_entries(
        *[(1, WINTER, YES, NO), (1, SPRING, NO, YES)],
        *[(2, WINTER, YES, YES), (2, datetime(2024, 1, 1, 9), YES, None)],
        (3, None, YES, YES),
    )
    draws = records(
        "pid sp_id collection_date",
        (1, "before any entry", "12/31/2023 23:59"),
        *[(1, "the day before", "3/31/24")] * 2,
        (1, "earlier that day", "4/1/2024 8:00"),
        (2, "tied", "2/2/24"),
        (3, "undated entry", "2/2/24"),
        (4, "stranger", "2/2/24"),
        (None, "nobody", "2/2/24"),
    )
    result_df = run("draws_without_consent", consent_log=consent_log, blood_draws=draws)
    assert to_multiset(result_df.select("sp_id", "entry_day", "reason")) == to_multiset(
        [
            ("before any entry", None, "no_earlier_entry"),
            *[("the day before", WINTER.date(), "not_yes")] * 2,
            ("tied", WINTER.date(), "not_yes"),
            ("undated entry", None, "no_earlier_entry"),
            ("stranger", None, "not_in_log"),
        ]
    )


def test_aliquots_without_consent(run):
    consent_log = make_consent_entries(
        *[
            (1, WINTER, YES, YES),
            (1, SPRING, NO, YES),
            (1, datetime(2024, 5, 1), NO, NO),
        ],
        *[(2, WINTER, YES, YES), (2, WINTER, ASK_AGAIN, YES)],
        *[(3, WINTER, YES, NO), (3, SPRING, None, NO)],
        (4, None, YES, YES),
    )
    slots = [
        (1, None),
        (1, "not available"),
        (1, "Not Available"),
        (2, None),
        (3, None),
        (4, None),
    ]
    result_df = run(
        "aliquots_without_consent",
        consent_log=consent_log,
        box_slots=records("pid availability_note", *slots, (None, None)),
    )
    assert to_multiset(
        result_df.select("pid", "consent", "consent_since", "reason")
    ) == to_multiset(
        [
            *[(1, "No", SPRING, "withdrawn")] * 2,
            (2, "Re-Approach", WINTER, "never_consented"),
            (4, None, None, "no_record"),
        ]
    )


def test_pick_list_allocates_oldest_aliquots_in_request_order(run):
    slots = records(
        "pid processing_type box box_position collection_date",
        (1, "Plasma", "A", "1", None),
        (1, "Plasma", "B", "9", SPRING),
        (1, "Plasma", "B", "10", SPRING),
        *[
            (1, "Plasma", "C", "1", datetime(2024, 6, 1)),
            (1, "Plasma", "C", "1", WINTER),
        ],
        *[(1, "plasma", "D", "1", WINTER), (1, "Plasma", "D", None, WINTER)],
    )
    requests = [(n, "PID", 1) for n in (50, 10, 10, 20, 30, 40)] + [
        (10, "PID", 2),
        (5, "pid", 1),
    ]
    pick_list_df = run(
        "request_pick_list",
        box_slots=slots,
        lookup_requests=records("request_id id_kind pid", *requests),
    )
    assert to_multiset(pick_list_df) == to_multiset(
        [
            (10, 1, "C", "1", WINTER),
            (20, 1, "B", "10", SPRING),
            (30, 1, "B", "9", SPRING),
            (40, 1, "A", "1", None),
            (50, 1, None, None, None),
            (10, 2, None, None, None),
        ]
    )


def test_unresolved_ids_exclude_unregistered_pid_with_aliquots(run):
    requests = [(1, "PID", pid, None) for pid in (1, 2, 3, 3, None)]
    requests += [
        (1, "MRN", None, "7"),
        (1, "MRN", None, "007"),
        (1, "Names", None, "P 1\n\nP 2"),
    ]
    patients = records(
        "pid registry mrn first_name last_name", (1, "p", "007", "P", "1")
    )
    result_df = run(
        "unresolved_request_ids",
        registry_patients=patients,
        box_slots=records("pid box", (2, "A")),
        lookup_requests=records("request_id id_kind pid id_text", *requests),
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, "PID", "3"), (1, "MRN", "7"), (1, "Names", "P 2")]
    )


def test_clinic_date_volume_at_lookback_window_boundaries(run):
    draws = records(
        "pid collection_date proc_type entered_at",
        (1, "5/6/2024 23:59", "PBMC", WINTER),
        (1, "5/7/2024", "Plasma", datetime(2024, 7, 1, 23, 59)),
        (1, "6/1/2024", "Serum", datetime(2024, 7, 2)),
        (1, "7/1/2024 23:59", "PAXgene", None),
        (1, "7/2/2024", "PBMC", WINTER),
        (2, "6/1/2024", "Urine", WINTER),
    )
    result_df = run(
        "schedule_volume_on_day",
        consent_log=make_consent_entries(
            *((pid, WINTER, YES, YES) for pid in (1, 1, 2, 3))
        ),
        schedules=records(
            "schedule_id clinic_date names_raw", (1, CLINIC_DAY, "P 1\nP 2\nP 3")
        ),
        blood_draws=draws,
    )
    assert to_multiset(result_df.drop("schedule_id", "clinic_date")) == to_multiset(
        [
            (1, datetime(2024, 7, 1, 23, 59), 18.5, 10.0),
            (2, datetime(2024, 6, 1), None, None),
            (3, None, None, None),
        ]
    )


def test_matches_only_eligible_controls_without_replacement(run):
    cancer_types = {1: "1", 2: "2", 3: "0", 4: "0", 5: "0", 6: "0", 7: "1"}
    consent_entries = make_consent_entries(
        *((pid, WINTER, NO if pid == 4 else YES, YES) for pid in cancer_types)
    )
    patients = [(pid, "p", "M", date(1950, pid, 1)) for pid in (1, 2, 3, 4, 5)]
    patients += [
        (5, "r", "F", None),
        (6, "p", "M", date(1951, 1, 1)),
        (7, "p", "M", None),
    ]
    pairs = run(
        "matched_controls",
        consent_log=[
            row | {"cancer_type": cancer_types[row["pid"]]} for row in consent_entries
        ],
        registry_patients=records("pid registry sex birth_date", *patients),
    ).collect()
    assert sorted(pair[:3] for pair in pairs) == [(1, "M", 1950), (2, "M", 1950)]
    assert {pair.control_pid for pair in pairs} == {3, None}


def test_consent_history_merges_unchanged_periods_and_breaks_ties_against_yes(run):
    march = datetime(2024, 3, 1)
    next_year = datetime(2025, 1, 1)
    consent_log = make_consent_entries(
        *[(1, WINTER, YES, None), (1, datetime(2024, 2, 1), YES, None)],
        *[(1, march, YES, None), (1, march, NO, None), (1, SPRING, None, YES)],
        *[
            (1, datetime(2024, 5, 1), NO, None),
            (1, next_year, YES, None),
            (2, None, YES, None),
        ],
    )
    assert to_multiset(run("consent_history", consent_log=consent_log)) == to_multiset(
        [
            (1, WINTER, march, "Yes"),
            (1, march, next_year, "No"),
            (1, next_year, None, "Yes"),
        ]
    )


def test_consent_rates_count_distinct_patients_and_clear_reapproach_after_consent(run):
    consent_log = make_consent_entries(
        *[(1, datetime(2023, 12, 31, 23), ASK_AGAIN, None), (1, WINTER, YES, None)],
        *[(2, WINTER, NO, None)] * 2,
        *[(3, None, YES, None), (4, SPRING, ASK_AGAIN, None)],
    )
    assert to_multiset(run("consent_rates", consent_log=consent_log)) == to_multiset(
        [
            ("clinic", "ClinicA", 2023, 1, 0, 1, 0.0),
            ("clinic", "ClinicA", 2024, 3, 1, 1, 1 / 3),
            ("clinic", "ClinicA", None, 3, 1, 1, 1 / 3),
        ]
    )
