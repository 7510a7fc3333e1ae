"""Tests for longitudinal donor jobs with hand-computed expected rows. All patients are synthetic."""

from datetime import date, datetime

from tests.support.cases import (
    BLADDER,
    CONTROL,
    UNAVAILABLE_NOTE,
    NO,
    PROSTATE,
    RENAL,
    draws,
    make_enrolled_entries,
    make_consent_entries,
    make_slots,
)
from tests.support.tables import to_multiset, records

NEW_YEAR = datetime(2024, 1, 1)


def test_draw_intervals_use_distinct_days_per_processing_type(run):
    days = ["1/1/24", "1/1/2024 9:30", "1/2/24", "1/5/24", "1/15/24", "2025-01-15"]
    blood_draws = draws(
        *((1, day, "Plasma") for day in days),
        *[(1, "1/1/24", "PBMCs"), (1, "1/3/24", "PBMC/DNA"), (1, "1/1/24", "plasma")],
        *[(1, "1/1/24", None), (None, "1/1/24", "Plasma"), (1, "2/30/24", "Plasma")],
    )
    first_day = date(2024, 1, 1)
    assert to_multiset(run("draw_intervals", blood_draws=blood_draws)) == to_multiset(
        [
            (1, "Plasma", 5, first_day, date(2025, 1, 15), 6.5, 366),
            (1, "PBMC", 2, first_day, date(2024, 1, 3), 2.0, 2),
            (1, "plasma", 1, first_day, first_day, None, None),
        ]
    )


def test_time_point_spacing_is_measured_from_last_selected_day(run):
    days = ["1/1/2024 23:00", "2/25/24", "2/26/24", "2/26/24", "4/21/24", "4/26/24"]
    time_points_df = run(
        "spaced_time_points", blood_draws=draws(*((1, day, None) for day in days))
    )
    assert to_multiset(time_points_df) == to_multiset(
        [
            (1, 1, date(2024, 1, 1), None),
            (1, 2, date(2024, 2, 26), 56),
            (1, 3, date(2024, 4, 26), 60),
        ]
    )


def test_rolling_window_includes_56_days_back_but_not_57(run):
    blood_draws = draws(
        *[(1, "1/1/24", "Plasma")] * 2,
        *[
            (1, "2/26/2024 18:00", "Serum"),
            (1, "2/27/24", "Urine"),
            (1, "6/1/24", "Urine"),
        ],
        (None, "1/1/24", "Plasma"),
    )
    assert to_multiset(
        run("rolling_eight_week_volume", blood_draws=blood_draws)
    ) == to_multiset(
        [
            (1, date(2024, 1, 1), 20.0, 20.0, 2),
            (1, date(2024, 2, 26), 6.0, 26.0, 3),
            (1, date(2024, 2, 27), None, 6.0, 2),
            (1, date(2024, 6, 1), None, None, 1),
        ]
    )


def test_retention_starts_at_first_consent_and_includes_empty_quarters(run):
    consents = make_consent_entries(
        (1, datetime(2023, 1, 1), NO, NO), (3, NEW_YEAR, NO, NO)
    ) + make_enrolled_entries(
        (1, datetime(2023, 12, 31, 23), RENAL),
        (2, datetime(2023, 10, 1), None),
        (4, datetime(2024, 7, 1), RENAL),
    )
    days_by_pid = {
        1: "9/30/23 10/1/23 6/30/24 6/30/24",
        2: "4/1/24 7/1/24",
        3: "1/5/24",
    }
    blood_draws = draws(
        *((pid, day, None) for pid in days_by_pid for day in days_by_pid[pid].split())
    )
    cohort_quarter = date(2023, 10, 1)
    assert to_multiset(
        run("donor_retention", consent_log=consents, blood_draws=blood_draws)
    ) == to_multiset(
        [
            (cohort_quarter, 0, 2, 1, 0.5),
            (cohort_quarter, 1, 2, 0, 0.0),
            (cohort_quarter, 2, 2, 2, 1.0),
        ]
    )


def test_time_to_metastasis_censors_at_as_of_date_and_excludes_baseline_findings(run):
    enrolled_at = datetime(2024, 6, 1, 15)
    consents = make_enrolled_entries(
        *((pid, enrolled_at, PROSTATE) for pid in (1, 1, 2, 3, 4)),
        *[(5, datetime(2024, 7, 1, 9), PROSTATE), (6, datetime(2024, 7, 2), PROSTATE)],
        (7, enrolled_at, CONTROL),
    )
    findings = records(
        "pid found_on",
        *[(1, date(2024, 6, 20)), (1, date(2024, 6, 11)), (1, None)],
        *[(2, date(2024, 7, 1)), (3, date(2024, 7, 2)), (4, date(2024, 6, 1))],
    )
    assert to_multiset(
        run("time_to_metastasis", consent_log=consents, mets_findings=findings)
    ) == to_multiset(
        [
            ("Prostate", 0, 4, 0, 1, 1.0),
            ("Prostate", 10, 3, 1, 0, 2 / 3),
            ("Prostate", 30, 2, 1, 1, 1 / 3),
        ]
    )


def test_accrual_forecast_follows_trend_and_clamps_at_zero(run):
    months = {PROSTATE: [4, 4, 4], RENAL: [5, 6, 6], BLADDER: [6, 7]}
    consents = make_enrolled_entries(
        *((1, datetime(2024, n, 1), code) for code in months for n in months[code])
    )
    month_ends = [
        date(2024, *month_day)
        for month_day in zip(range(7, 13), [31, 31, 30, 31, 30, 31])
    ]
    expected = {
        "Prostate": ([0] * 6, [3] * 6),
        "Renal": ([3, 4, 5, 6, 7, 8], [6, 10, 15, 21, 28, 36]),
        "Bladder": ([1] * 6, [2, 3, 4, 5, 6, 7]),
    }
    assert to_multiset(run("accrual_forecast", consent_log=consents)) == to_multiset(
        (cancer_type, *row)
        for cancer_type, series in expected.items()
        for row in zip(month_ends, *series)
    )


def test_sample_reports_handle_multiple_cancer_types_and_controls(run):
    early = datetime(2024, 1, 2, 7)
    late = datetime(2024, 1, 2, 8)
    cancer_types = [(1, PROSTATE), (1, BLADDER), (2, CONTROL), (3, PROSTATE)]
    tables = {
        "consent_log": make_enrolled_entries(
            *((pid, NEW_YEAR, code) for pid, code in cancer_types)
        ),
        "blood_draws": draws(
            *[
                (1, str(late), "Plasma"),
                (1, str(early), "Plasma"),
                (2, "1/1/24", "Serum"),
            ],
            *[(3, str(early), "Plasma")] * 2,
            (4, "1/9/24", "Plasma"),
        ),
    }
    assert to_multiset(run("first_samples", **tables)) == to_multiset(
        [
            (1, "Plasma", "Bladder", early),
            (2, "Serum", "Control", NEW_YEAR),
            (3, "Plasma", "Prostate", early),
        ]
    )
    assert to_multiset(
        run("sample_event_counts", **tables).drop("proc_type")
    ) == to_multiset(
        [
            *[("Bladder", early, 1, 1), ("Bladder", late, 1, 2)],
            *[
                ("Prostate", early, 1, 1),
                ("Prostate", early, 3, 2),
                ("Prostate", late, 1, 3),
            ],
        ]
    )
    columns = ["collection_day", "prostate_plasma", "bladder_plasma", "renal_serum"]
    assert to_multiset(
        run("sample_curves_wide", **tables).select(columns)
    ) == to_multiset([(date(2024, 1, 1), 0, 0, None), (date(2024, 1, 2), 3, 2, None)])


def test_feasibility_counts_only_available_aliquots_with_active_consent(run):
    consents = make_enrolled_entries(
        *((pid, NEW_YEAR, PROSTATE) for pid in (1, 1, 2, 3, 4))
    )
    consents += make_consent_entries((4, datetime(2024, 2, 1), NO, NO))
    slots = make_slots(
        "pid processing_type availability_note",
        *[
            (1, "Plasma", None),
            (1, "PAXgene", None),
            (2, "Plasma", None),
            (2, "Serum", UNAVAILABLE_NOTE),
        ],
        *[(3, "plasma", None), (4, "Plasma", None)],
    )
    assert to_multiset(
        run("cohort_feasibility", consent_log=consents, box_slots=slots)
    ) == to_multiset(
        [
            ("Prostate", False, True, False, True, False, 1, 1),
            ("Prostate", False, True, False, False, False, 1, 2),
            ("Prostate", False, False, False, False, False, 1, 3),
        ]
    )


def test_stale_recent_blood_compares_at_day_granularity(run):
    logged_dates = [
        (1, "1/2/24"),
        (1, "1/1/24"),
        (2, "soon"),
        (3, "1/2/24"),
        (4, "1/1/24"),
    ]
    logged_dates += [(5, "2024-01-03"), (6, None)]
    consents = records(
        "sheet pid most_recent_blood", *(("Clinic B", *row) for row in logged_dates)
    )
    blood_draws = draws(*((pid, "1/2/2024 16:00", None) for pid in (1, 2, 4, 5, 7)))
    day = date(2024, 1, 2)
    assert to_multiset(
        run("stale_recent_blood", consent_log=consents, blood_draws=blood_draws)
    ) == to_multiset(
        [
            (2, None, day, "not_logged"),
            (3, day, None, "no_draw"),
            (4, date(2024, 1, 1), day, "log_behind"),
            (5, date(2024, 1, 3), day, "log_ahead"),
        ]
    )
