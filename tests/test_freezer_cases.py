"""Tests for freezer inventory jobs with hand-computed expected rows. All specimens are synthetic."""

import math
from datetime import date, datetime

from tests.support.cases import UNAVAILABLE_NOTE, make_slots
from tests.support.tables import to_multiset, records


def test_slot_collisions_require_distinct_available_aliquots_in_valid_position(run):
    slots = make_slots(
        "box_position pid specimen_id availability_note",
        *[
            ("81", 1, "a", None),
            ("081", 1, None, None),
            (" 81.0", 2, "a", "not available"),
        ],
        *[("2", 1, "a", None)] * 2,
        *[("3", 1, "a", None), ("3", 2, "b", UNAVAILABLE_NOTE), ("3", None, "c", None)],
        *(
            (position, pid, "a", None)
            for position in ("0", "82", "1.5")
            for pid in (1, 2)
        ),
    )
    assert run("slot_collisions", box_slots=slots).collect() == [("A", 81, 3, 2)]


def test_time_to_freeze_handles_midnight_rollover_and_deduplicates_specimens(run):
    specimen_times = [
        *[("a", "23:50:00", "00:10:30")] * 2,
        *[("b", "08:00:00", "08:00:00"), ("c", "08:00:00", "08:10:00")],
        ("d", "08:00:30", "08:00:00"),
        *(
            ("e", invalid_time, "09:00:00")
            for invalid_time in ("8:00:00", "24:00:00", "08:00:00\n", None)
        ),
    ]
    slots = make_slots(
        "pid processor processing_type specimen_id draw_time freeze_time",
        *((1, "Ann", "Plasma", *row) for row in specimen_times),
    )
    assert to_multiset(run("time_to_freeze", box_slots=slots)) == to_multiset(
        [("Ann", "Plasma", 4, 367.5, 10.0, 1439.5, 1439.5)]
    )


def test_inventory_counts_all_available_aliquots_but_sums_only_valid_volumes(run):
    slots = make_slots(
        "pid processing_type specimen_id box volume_ml availability_note",
        *[(1, "Plasma", "a", "A", 0.5, None)] * 2,
        *[
            (1, "Plasma", None, "B", math.inf, "not available"),
            (1, "Plasma", "b", "C", 9.0, UNAVAILABLE_NOTE),
        ],
        *((1, "Serum", None, "A", volume, None) for volume in (math.nan, 0.0, -1.0)),
        *[(1, None, "c", "A", 1.0, None), (None, "Plasma", "d", "A", 1.0, None)],
    )
    assert to_multiset(run("available_aliquot_counts", box_slots=slots)) == to_multiset(
        [(1, "Plasma", 3, 1, 2, 1.0), (1, "Serum", 3, 0, 1, None)]
    )


def test_inventory_cube_distinguishes_nulls_from_subtotals(run):
    slots = make_slots(
        "pid disease_db collection_date volume_ml availability_note",
        (1, "Renal", datetime(2020, 12, 31, 23), 1.0, None),
        (1, None, None, 2.0, UNAVAILABLE_NOTE),
        (None, "Renal", None, 4.0, None),
    )
    available_metrics = (1, 1, 1, 1.0)
    unavailable_metrics = (1, 1, 0, None)
    total_metrics = (2, 1, 1, 1.0)
    assert to_multiset(run("inventory_cube", box_slots=slots)) == to_multiset(
        [
            *(
                (grouping_id, "Renal", None, 2020, *available_metrics)
                for grouping_id in (0, 2)
            ),
            *(
                (grouping_id, "Renal", None, None, *available_metrics)
                for grouping_id in (1, 3)
            ),
            *(
                (grouping_id, None, None, 2020, *available_metrics)
                for grouping_id in (4, 6)
            ),
            *(
                (grouping_id, None, None, None, *unavailable_metrics)
                for grouping_id in (0, 1, 2, 3, 4, 6)
            ),
            *(
                (grouping_id, None, None, None, *total_metrics)
                for grouping_id in (5, 7)
            ),
        ]
    )


def test_heavy_donors_exceed_one_thousandth_of_available_aliquots(run):
    aliquots = (
        [(1, None)] * 2995
        + [(2, None)] * 4
        + [(3, None)]
        + [(3, UNAVAILABLE_NOTE), (None, None)] * 9
    )
    heavy_donors_df = run(
        "approx_heavy_donors", box_slots=make_slots("pid availability_note", *aliquots)
    )
    assert to_multiset(heavy_donors_df) == to_multiset([(1, 2995, 3000), (2, 4, 3000)])


def test_lineage_selects_min_parent_id_and_flags_paths_into_cycles(run):
    edges = ["ba", "bz", "cb", "cb", "dc", "ss", "xy", "yx", "wx"]
    slots = make_slots(
        "specimen_id comment_text",
        *((child, f"Split from {parent}") for child, parent in edges),
        *[("e", "Split from d "), ("f", "Split from "), ("g", "split from a")],
        (None, "Split from a"),
    )
    assert to_multiset(run("specimen_lineage", box_slots=slots)) == to_multiset(
        [
            *[
                ("b", "a", "a", 1, False),
                ("c", "b", "a", 2, False),
                ("d", "c", "a", 3, False),
            ],
            ("e", "d ", "d ", 1, False),
            *((*edge, None, None, True) for edge in ("ss", "xy", "yx", "wx")),
        ]
    )


def test_sample_on_finding_date_counts_as_post_metastasis(run):
    day_before = datetime(2024, 3, 9)
    finding_day = datetime(2024, 3, 10)
    findings = records(
        "pid found_on", (1, date(2024, 5, 1)), (1, finding_day.date()), (2, None)
    )
    slots = make_slots(
        "pid processing_type specimen_id collection_date availability_note",
        *[
            (1, "Plasma", "c", day_before.replace(hour=23), None),
            (1, "Plasma", "b", day_before, None),
        ],
        *[
            (1, "Plasma", "e", finding_day, None),
            (1, "Plasma", "d", finding_day.replace(hour=8), None),
        ],
        *[
            (1, "Plasma", "a", finding_day, UNAVAILABLE_NOTE),
            (1, "Plasma", "a", datetime(2024, 1, 1), None),
        ],
        *[
            (1, "Serum", "f", day_before, None),
            (1, "Serum", None, finding_day, None),
            (2, "PAX", "g", finding_day, None),
        ],
    )
    assert to_multiset(
        run("samples_around_metastasis", mets_findings=findings, box_slots=slots)
    ) == to_multiset(
        [
            (
                1,
                "Plasma",
                finding_day.date(),
                day_before.date(),
                "b",
                finding_day.date(),
                "d",
            ),
            (1, "Serum", finding_day.date(), day_before.date(), "f", None, None),
        ]
    )


def test_reconciliation_reports_first_mismatch_and_case_folds_only_ascii(run):
    draw_day = datetime(2024, 1, 2, 9)
    next_day = datetime(2024, 1, 3)
    blood_draws = records(
        "sp_id pid collection_date",
        *((specimen_id, 1, "1/2/24") for specimen_id in ("A", "A", "B", "C", "é", " ")),
        ("D", 1, "never"),
    )
    slots = make_slots(
        "specimen_id pid collection_date",
        *[
            ("a ", None, draw_day),
            ("A", 1, None),
            ("B", 2, next_day),
            ("C", 1, next_day),
        ],
        *[("D", 1, draw_day), ("É", 1, draw_day)],
    )
    assert to_multiset(
        run("reconcile_draws_aliquots", blood_draws=blood_draws, box_slots=slots)
    ) == to_multiset(
        [
            *[
                ("A", 2, 2, "ok"),
                ("B", 1, 1, "pid_mismatch"),
                ("C", 1, 1, "date_mismatch"),
            ],
            *[
                ("D", 0, 1, "freezer_only"),
                ("é", 1, 0, "draw_only"),
                ("É", 0, 1, "freezer_only"),
            ],
        ]
    )


def test_suggest_proc_type_counts_one_vote_per_specimen_and_freezer_type(run):
    specimen_types = [
        ("a", "Pax"),
        ("a", "Pax"),
        ("b", "Pax"),
        (None, "Urine"),
        ("c", "PBMCs"),
    ]
    blood_draws = records(
        "collection_date sp_id proc_type", *(("1/2/24", *row) for row in specimen_types)
    )
    slots = make_slots(
        "specimen_id processing_type",
        *[("a", "Plasma")] * 3,
        *[("b", "PAXgene"), ("b", "PAX"), ("b", "Pax"), ("B", "Plasma")],
    )
    assert to_multiset(
        run("suggest_proc_type", blood_draws=blood_draws, box_slots=slots)
    ) == to_multiset([("Pax", 3, "PAX", 1, 2), ("Urine", 1, None, 0, 0)])
