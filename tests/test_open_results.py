"""Property checks for jobs that return approximate results or have multiple valid outputs."""

import hashlib
import hmac
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import product
from math import ceil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cryoledger.definitions import sql_definition
from cryoledger.plans.bank import Biobank
from cryoledger.plans.donors import reach
from cryoledger.plans.freezer.boxes import box_consolidation_plan
from cryoledger.plans.freezer.handling import PERCENTILES, approx_freeze_quantiles
from cryoledger.plans.freezer.inventory import approx_donor_counts, estimate_donors
from cryoledger.plans.freezer.stocktaking import (
    aliquot_ledger_sorted,
    freezer_audit_sample,
)
from cryoledger.plans.research.release import SECRET_ENV_VAR, coded_specimen_release
from cryoledger.plans.schedules.suggestions import schedule_name_suggestions
from tests.support.brute_force import edit_distance
from tests.support.tables import to_multiset, run_sql, write_bank


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_bank, data_root) -> str:
    return odd_bank if request.param == "odd" else str(data_root / "sf0.001")


def query_sql_definition(
    data_dir: str, name: str, columns: str = "*", clauses: str = ""
) -> list[tuple]:
    table = run_sql(
        data_dir, f"SELECT {columns} FROM ({sql_definition(name)}) {clauses}"
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def is_close(estimate: int, truth: int) -> bool:
    return abs(estimate - truth) <= max(2, 0.05 * truth)


def test_name_suggestions_match_brute_force(spark, data_dir):
    def normalize_name(first_name: str, last_name: str) -> str:
        lowered = re.sub(
            "[A-Z]", lambda match: match[0].lower(), f"{first_name} {last_name}"
        )
        return re.sub("[ \t\r\u00a0]+", " ", lowered).strip(" ")

    pids_by_name = defaultdict(set)
    for *name, pid in query_sql_definition(
        data_dir, "build_tracking", "first_name, last_name, pid"
    ):
        if None not in name:
            pids_by_name[tuple(name)].add(pid)
    expected = set()
    for schedule_id, line_no, *name in query_sql_definition(
        data_dir, "parse_schedule_names"
    ):
        if tuple(name) in pids_by_name or not normalize_name(*name):
            continue
        distances = {
            other: edit_distance(normalize_name(*name), normalize_name(*other))
            for other in pids_by_name
        }
        if (min_distance := min(distances.values())) <= 2:
            nearest = (
                pid
                for other in pids_by_name
                if distances[other] == min_distance
                for pid in pids_by_name[other]
            )
            expected |= {(schedule_id, line_no, pid, min_distance) for pid in nearest}
    assert expected
    assert to_multiset(schedule_name_suggestions(spark, data_dir)) == to_multiset(
        expected
    )


def test_ledger_files_are_numbered_and_sorted(spark, data_dir, as_if_large):
    ledger_df = aliquot_ledger_sorted(spark, data_dir).drop("ledger_no")
    assert to_multiset(ledger_df) == to_multiset(
        query_sql_definition(data_dir, "build_aliquots", ", ".join(ledger_df.columns))
    )

    files = sorted(
        Path(Biobank(spark, data_dir).store.location("aliquot_ledger")).glob("part-*")
    )
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    sort_keys = [(row["pid"], row["collection_date"] or datetime.max) for row in rows]
    assert len(files) > 1
    assert [row["ledger_no"] for row in rows] == list(range(1, len(rows) + 1))
    assert sort_keys == sorted(sort_keys)


def test_consolidation_moves_tubes_from_least_occupied_boxes_to_free_slots(
    spark, data_dir, request
):
    slots = query_sql_definition(data_dir, "box_slot_states")
    occupancy = Counter(box for box, _, occupied in slots if occupied)
    ranked_boxes = sorted(occupancy, key=lambda box: (-occupancy[box], box))
    retained_boxes = set(ranked_boxes[: ceil(occupancy.total() / 81)])

    moves = box_consolidation_plan(spark, data_dir).collect()
    destinations = {move[2:] for move in moves}
    assert moves and len(destinations) == len(moves)
    free_slots = {
        (box, slot)
        for box, slot, occupied in slots
        if box in retained_boxes and not occupied
    }
    assert destinations <= free_slots
    assert to_multiset(move[:2] for move in moves) == to_multiset(
        (box, slot)
        for box, slot, occupied in slots
        if occupied and box not in retained_boxes
    )
    request.getfixturevalue("as_if_large")
    assert to_multiset(box_consolidation_plan(spark, data_dir)) == to_multiset(moves)


def test_audit_samples_two_percent_of_each_processing_type(spark, data_dir):
    columns = "processing_type, box, box_position, pid, specimen_id"
    tubes = {
        tube
        for tube in query_sql_definition(data_dir, "available_aliquots", columns)
        if None not in tube
    }
    stratum_sizes = Counter(tube[0] for tube in tubes)
    sample = freezer_audit_sample(spark, data_dir, seed=3).collect()
    assert len({row[:5] for row in sample} & tubes) == len(sample)
    assert Counter((row[0], row.stratum_size) for row in sample) == {
        (proc_type, size): ceil(size / 50) for proc_type, size in stratum_sizes.items()
    }


def test_released_catalogue_masks_pids_and_dates(spark, data_dir, tmp_path):
    secret = "made up for this test"
    expected = query_sql_definition(
        data_dir,
        "available_aliquots",
        """pid, collection_date::DATE - min(collection_date::DATE) OVER (PARTITION BY pid),
           processing_type, count(*), sum(usable_ml)""",
        f"""WHERE collection_date IS NOT NULL AND processing_type IS NOT NULL
              AND pid IN ({sql_definition("consenting_patients")})
            GROUP BY pid, collection_date::DATE, processing_type""",
    )
    donor_codes = {
        pid: hmac.new(secret.encode(), str(pid).encode(), hashlib.sha256).hexdigest()
        for pid, *_ in expected
    }
    catalogue_df = coded_specimen_release(spark, data_dir, str(tmp_path), secret=secret)
    assert to_multiset(catalogue_df) == to_multiset(
        (donor_codes[pid], *rest) for pid, *rest in expected
    )
    links_df = Biobank(spark, data_dir, str(tmp_path)).store.read("donor_code_links")
    assert to_multiset(links_df.select("pid", "donor_code")) == to_multiset(
        donor_codes.items()
    )


def test_specimen_release_requires_secret(spark, odd_bank, monkeypatch):
    monkeypatch.delenv(SECRET_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match="secret"):
        coded_specimen_release(spark, odd_bank)


@pytest.fixture(params=["odd", "large"])
def estimated_dir(request, odd_bank, data_root) -> str:
    return odd_bank if request.param == "odd" else str(data_root / "sf0.1")


def test_approx_donor_counts_are_within_tolerance(spark, estimated_dir):
    exact_table = run_sql(
        estimated_dir,
        """SELECT disease_db, year(collection_date) AS collection_year,
                  count(*), count(DISTINCT pid), count(DISTINCT specimen_id)
           FROM box_slots
           WHERE pid IS NOT NULL AND disease_db IS NOT NULL AND collection_date IS NOT NULL
           GROUP BY ROLLUP (disease_db, collection_year)""",
    )
    exact_counts = {row[:2]: row[2:] for row in to_multiset(exact_table)}
    estimates = approx_donor_counts(spark, estimated_dir).collect()
    assert to_multiset(row[:2] for row in estimates) == to_multiset(exact_counts)
    for row in estimates:
        aliquots, donors, specimens = exact_counts[row[:2]]
        assert row.aliquots == aliquots
        assert is_close(row.donors, donors) and is_close(row.specimens, specimens)

    slots_df = Biobank(spark, estimated_dir).filled_slots()
    recomputed_df = estimate_donors(slots_df.union(slots_df).repartition(3)).drop(
        "aliquots"
    )
    assert to_multiset(recomputed_df) == to_multiset(
        (*row[:2], *row[3:]) for row in estimates
    )


def test_approx_freeze_quantiles_are_within_rank_tolerance(spark, estimated_dir):
    columns = "processing_type, list(delay ORDER BY delay)"
    delays = dict(
        query_sql_definition(
            estimated_dir, "handling_delays", columns, "GROUP BY processing_type"
        )
    )
    rows = approx_freeze_quantiles(spark, estimated_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        product(delays, PERCENTILES)
    )
    for proc_type, pct, handling_count, delay in rows:
        lower_rank = bisect_left(delays[proc_type], delay)
        upper_rank = bisect_right(delays[proc_type], delay)
        assert handling_count == len(delays[proc_type]) and lower_rank < upper_rank
        assert (
            lower_rank / handling_count * 100 <= pct + 0.5
            and upper_rank / handling_count * 100 >= pct - 0.5
        )


def test_approx_cumulative_donors_are_within_tolerance(spark, estimated_dir):
    monthly_donors = query_sql_definition(
        estimated_dir,
        "build_draws",
        "proc_type, last_day(collection_date), list(DISTINCT pid)",
        "WHERE pid IS NOT NULL AND proc_type IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2",
    )
    estimates = sorted(reach.approx_cumulative_donors(spark, estimated_dir).collect())
    cumulative_pids = defaultdict(set)
    for row, (proc_type, month_end, pids) in zip(
        estimates, monthly_donors, strict=True
    ):
        cumulative_pids[proc_type].update(pids)
        assert row[:2] == (proc_type, month_end)
        assert is_close(row.month_donors, len(pids))
        assert is_close(row.cumulative_donors, len(cumulative_pids[proc_type]))


def test_cumulative_donors_update_incrementally(spark, tmp_path):
    def write_monthly_bank(month: int, *pids: int) -> str:
        draw = {"proc_type": "Serum", "collection_date": f"{month}/5/24"}
        draws = [
            draw | {"pid": pid, "entered_at": datetime(2024, month, 5)} for pid in pids
        ]
        return write_bank(tmp_path / f"month_{month}", blood_draws=draws)

    store_dir = str(tmp_path / "store")
    since = date(2024, 2, 5)
    reach.approx_cumulative_donors(spark, write_monthly_bank(1, 7, 8), store_dir)
    incremental_df = reach.approx_cumulative_donors(
        spark, write_monthly_bank(2, 8, 9), store_dir, since=since
    )
    assert [row[2:] for row in sorted(incremental_df.collect())] == [(2, 2), (2, 3)]


def test_donor_sketches_are_bounded_in_size_and_mergeable(spark):
    draws_df = spark.range(300_000).selectExpr(
        "id % 200000 AS pid",
        "'Serum' AS proc_type",
        "make_timestamp_ntz(2024, int(1 + id DIV 100000), 1, 0, 0, 0) AS collection_date",
    )
    full_build_df = reach.build_monthly_sketches(draws_df)
    incremental_df = reach.update_sketches(
        reach.build_monthly_sketches(draws_df.filter("pid < 150000")),
        draws_df.filter("pid >= 120000"),
    )
    rows = sorted(reach.estimate_donors_over_time(incremental_df).collect())
    assert rows == sorted(reach.estimate_donors_over_time(full_build_df).collect())
    assert all(
        map(
            is_close,
            (row.cumulative_donors for row in rows),
            (100_000, 200_000, 200_000),
        )
    )
    assert all(len(row.donors) < 132_000 for row in full_build_df.collect())
