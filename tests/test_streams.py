"""Test streams against their SQL definitions with out-of-order data, restarts and batch replays."""

import os
import random
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from cryoledger.definitions import sql_definition
from cryoledger.sources.tables import SCHEMAS, stream_table
from cryoledger.streaming.intake import start_ingest
from cryoledger.streaming.storage import prune_history
from cryoledger.streaming.tables import AppendTable, KeyedTable
from cryoledger.workspace import materialize, session_settings
from tests.support.cases import draws
from tests.support.jobs import run_job
from tests.support.odd_bank import generate_edge_case_tables
from tests.support.plans import count_operator_rows
from tests.support.tables import (
    assert_same_table,
    to_multiset,
    make_dataframe,
    run_sql,
    write_bank,
    write_rows,
)

# Maps each job to its streaming source tables and the SQL definition of its expected result.
STREAMS = {
    "stream_draws_ingest": (["blood_draws"], "entered_draws"),
    "upsert_draws": (["blood_draws"], "current_draw_records"),
    "stream_unique_samples": (["blood_draws"], "stream_unique_samples"),
    "stream_patient_draw_status": (["blood_draws"], "stream_patient_draw_status"),
    "stream_eight_week_volume": (["blood_draws"], "stream_eight_week_volume"),
    "stream_collection_episodes": (["blood_draws"], "stream_collection_episodes"),
    "stream_draw_storage_match": (
        ["blood_draws", "box_slots"],
        "stream_draw_storage_match",
    ),
    "stream_accruals": (["consent_log"], "stream_accruals"),
    "stream_schedule_prep": (["schedules"], "stream_schedule_prep"),
}


def delete_last_commits(store_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash just after a batch is written."""
    for commits_dir in store_dir.glob("streams/**/checkpoint/commits"):
        latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_independent_of_batching_order_and_restarts(
    spark, odd_bank, tmp_path, name
):
    streaming_tables, definition = STREAMS[name]
    tables = generate_edge_case_tables(seed=1)
    data_dir = tmp_path / "data"
    store_dir = tmp_path / "store"
    for table in SCHEMAS.keys() - streaming_tables:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))

    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        for batch_index in range(3):
            for table in streaming_tables:
                file = data_dir / f"{table}.parquet" / f"arrival-{batch_index}.parquet"
                write_rows(file, table, tables[table][batch_index::3])
            if batch_index == 2:
                delete_last_commits(store_dir)
            result_df = run_job(name, spark, str(data_dir), str(store_dir))
        assert_same_table(result_df, run_sql(odd_bank, sql_definition(definition)))

    if name == "stream_schedule_prep":
        expected = run_sql(odd_bank, sql_definition("schedule_prep"))
        schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
        prepared_table = AppendTable(
            spark, f"{store_dir}/streams/schedules/prepared", schema
        )
        assert_same_table(prepared_table.read(), expected)


def test_running_stream_ingests_old_file_and_quarantines_invalid_dates(spark, tmp_path):
    landing_dir = tmp_path / "blood_draws.parquet"
    write_rows(
        landing_dir / "1.parquet",
        "blood_draws",
        [{"pid": 1, "collection_date": "1/2/20"}],
    )
    stream_df = stream_table(spark, str(tmp_path), "blood_draws")
    ingest_job = start_ingest(
        stream_df, str(tmp_path / "out"), every="100 milliseconds"
    )
    late_rows = [
        {"pid": 2, "collection_date": "1/3/20"},
        {"pid": 3, "collection_date": "soon"},
    ]
    write_rows(tmp_path / "2.parquet", "blood_draws", late_rows)
    os.utime(tmp_path / "2.parquet", (0, 0))
    ingest_job.queries[0].processAllAvailable()
    (tmp_path / "2.parquet").rename(landing_dir / "2.parquet")

    assert sorted(row.pid for row in ingest_job.drain().collect()) == [1, 2]
    rejected_df = spark.read.parquet(str(tmp_path / "out/rejects/table"))
    assert rejected_df.select("pid", "collection_date", "reason").collect() == [
        (3, "soon", "bad_date")
    ]
    assert not spark.streams.active


def test_eight_week_volume_shuffles_before_expanding_windows(run):
    days = [date(2020, 1, 6) + timedelta(weeks=10 * n) for n in range(20)]
    draw_rows = draws(*((1, str(day), "Plasma") for day in days))
    windows_df = run("stream_eight_week_volume", blood_draws=draw_rows)
    assert windows_df.count() == 8 * len(days)
    assert count_operator_rows(windows_df, "Exchange", "shuffleRecordsWritten") == len(
        days
    )


def test_eight_week_volume_handles_gaps_nulls_and_duplicates(spark, tmp_path):
    sunday = date(1969, 12, 14)
    paired_draws = [
        (gap, str(sunday + timedelta(n)), "Serum")
        for gap in range(66)
        for n in (0, gap)
    ]
    no_volume = [
        (100, "1/6/20", "Urine"),
        (100, "1/13/20", None),
        (100, "2/3/20", "PAX"),
    ]
    invalid_draws = [(None, "1/6/20", "PAX"), (101, None, "PAX"), (101, "", "PAX")]
    data_dir = write_bank(
        tmp_path,
        blood_draws=draws(*paired_draws, *no_volume, *no_volume, *invalid_draws),
    )
    name = "stream_eight_week_volume"
    assert_same_table(
        run_job(name, spark, data_dir), run_sql(data_dir, sql_definition(name))
    )


def test_keyed_table_upserts_are_idempotent_across_compactions(spark, tmp_path):
    schema, rng, expected = "key int, value int", random.Random(6), {}
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], compact_every=2)
    assert table.read().count() == 0
    for batch_id in range(6):
        changes = dict.fromkeys(rng.sample([None, *range(6)], 3), batch_id)
        batch_df = make_dataframe(spark, schema, changes.items())
        for _ in range(2 if batch_id in (2, 3) else 1):
            previous_values = {key: expected[key] for key in changes if key in expected}
            assert to_multiset(table.stored_rows(batch_df, batch_id)) == to_multiset(
                previous_values.items()
            )
            table.upsert(batch_df, batch_id)
        expected |= changes
        assert to_multiset(table.read()) == to_multiset(expected.items())
    assert len(list(tmp_path.glob("*.since-*"))) >= 2

    superseded_dirs = {Path(folder).name for folder in table.superseded()}
    active_files = [
        *table.read().inputFiles(),
        *table.stored_rows(batch_df, batch_id).inputFiles(),
    ]
    assert superseded_dirs and superseded_dirs.isdisjoint(
        Path(file).parent.name for file in active_files
    )


def test_small_batches_avoid_full_table_scan_and_rewrite(spark, tmp_path):
    history_df = spark.range(0, 500_000, 1, 2).selectExpr("id AS key", "0 AS value")
    table = KeyedTable(
        spark, str(tmp_path), history_df.schema, ["key"], compact_every=2
    )
    table.upsert(history_df, 0)
    initial_files = set(table.read().inputFiles())
    for batch_id in (1, 2, 3):
        batch_df = materialize(
            history_df.where(f"key < {batch_id}").selectExpr("key", "1 AS value")
        )
        stored_df = table.stored_rows(batch_df, batch_id)
        assert 0 < count_operator_rows(stored_df, "Scan parquet") < 25_000
        assert stored_df.count() == batch_id
        table.upsert(batch_df, batch_id)
    assert initial_files < set(table.read().inputFiles())
    assert dict(table.read().groupBy("value").count().collect()) == {0: 499_997, 1: 3}


def test_storage_match_prunes_history_between_late_and_recent_rows(spark, tmp_path):
    columns = ("id AS pid", "string(id) AS sp_id", "int(id % 2000) AS day")
    history_df = spark.range(0, 500_000, 1, 2).selectExpr(*columns)
    history_table = AppendTable(spark, str(tmp_path), history_df.schema, "day")
    pruned_df = prune_history(
        history_table.append(history_df, 0),
        materialize(history_df.where("pid IN (5, 1990)")),
    )
    assert 0 < count_operator_rows(pruned_df, "Scan parquet") < 25_000
    assert sorted(row.pid for row in pruned_df.collect()) == [5, 1990]
