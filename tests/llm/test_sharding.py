from collections import Counter

import pytest

from cryoledger.llm.sharding import (
    assign_shards,
    build_lookup_table,
    shard_documents,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns
from tests.support.tables import to_multiset


def test_slots_are_evenly_distributed_across_shards():
    slots_per_shard = Counter(build_lookup_table(range(13), 1009))
    assert slots_per_shard.keys() == set(range(13))
    assert set(slots_per_shard.values()) == {77, 78}


def test_removing_a_shard_reassigns_few_other_slots():
    before = build_lookup_table(range(20))
    after = build_lookup_table(set(range(20)) - {7})
    assert 7 not in after
    assert sum(old not in (7, new) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


def test_lookup_table_is_independent_of_shard_order():
    assert build_lookup_table([5, 1, 3, 1], 101) == build_lookup_table([1, 3, 5], 101)


@pytest.mark.parametrize("shards, slots", [(3, 100), (0, 101), (102, 101), (1, 1)])
def test_rejects_invalid_shard_and_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(range(shards), slots)


def test_shard_assignments_match_lookup_table(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "b", None),
        (9, "x" * 10**6),
        (3, "one"),
    ]
    rows += [(n, "text") for n in range(100, 1100)]
    sharded = assign_shards(make_documents(spark, rows), range(5), slots=503).collect()
    lookup_table = build_lookup_table(range(5), 503)
    assert to_multiset(row[:2] for row in sharded) == to_multiset(
        row[:2] for row in rows
    )
    assert all(row.shard == lookup_table[row.slot] for row in sharded)
    assert len({(row.doc_id, row.shard) for row in sharded}) == len(
        {row[0] for row in rows}
    )
    assert min(Counter(row.shard for row in sharded).values()) > 150


def test_shard_assignment_avoids_shuffles_and_python_udfs(spark, as_if_large):
    plan = (
        assign_shards(make_documents(spark, [(1, "a")]))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not any(
        marker in plan.toString() for marker in ("partitioning(", "Python", "RDD")
    )


def test_output_columns_replace_conflicting_input_columns(spark):
    sharded = assign_shards(
        with_conflicting_columns(make_documents(spark, [(1, "a")]), "Shard", "slot")
    )
    assert sharded.columns == [
        "doc_id",
        "text",
        "source",
        "row",
        "a.b",
        "count",
        "slot",
        "shard",
    ]
    assert sharded.first()["a.b"] == "mine"


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []])
def test_written_shards_round_trip(spark, tmp_path, texts):
    sharded = assign_shards(make_documents(spark, enumerate(texts)), range(3))
    assert to_multiset(write_shards(sharded, str(tmp_path / "shards"))) == to_multiset(
        sharded
    )


def test_sharding_sample_corpus_preserves_all_rows(spark, data_root):
    source = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    sharded = shard_documents(spark, str(data_root / "sf0.001"))
    assert to_multiset(sharded.drop("slot", "shard")) == to_multiset(source)
