import random
from collections import Counter

import corpus_pipeline
from cryoledger.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)
from tests.support.tables import make_dataframe


def write_benchmark(spark, data_dir, *texts):
    items = make_dataframe(spark, "item_id bigint, text string", enumerate(texts))
    items.write.parquet(str(data_dir / "benchmark.parquet"))


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    benchmark_item = random_text(rng, 30)
    write_benchmark(spark, tmp_path, benchmark_item)
    clean = [(n, random_text(rng, 100), ("a", "b", None)[n % 3]) for n in range(60)]
    clean += [(None, random_text(rng, 100), "a"), (60, random_text(rng, 20_000), "a")]
    low_quality = [(100, text) for text in (*EDGE_CASE_TEXTS, "again and " * 50)]
    duplicates = [
        clean[0],
        (200, clean[1][1]),
        (201, apply_random_edits(rng, clean[2][1], 1), "a"),
    ]
    contaminated = [
        (300, f"{random_text(rng, 50)} {benchmark_item} {random_text(rng, 5)}", "b")
    ]
    docs = make_documents(
        spark,
        clean + low_quality + [(*row[:2], "a") for row in duplicates] + contaminated,
    )
    docs = with_conflicting_columns(
        docs, "original", "kept", "size", "copies", "similarity", "digest"
    )

    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, str(tmp_path)))
        ids_by_stage[name] = Counter(row.doc_id for row in docs.collect())

    assert ids_by_stage["quality_rules"] == Counter(
        row[0] for row in clean + duplicates + contaminated
    )
    assert ids_by_stage["near_duplicates"] == Counter(
        row[0] for row in clean + contaminated
    )
    assert ids_by_stage["decontamination"] == Counter(row[0] for row in clean)
    assert ids_by_stage["mixing"].keys() <= ids_by_stage["decontamination"].keys()
    assert set(ids_by_stage["mixing"].values()) == {1, 2}
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert docs.columns == [*columns, "slot", "shard"]
    assert docs.select("original", "kept", "size").distinct().collect() == [
        ("mine",) * 3
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
