import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from cryoledger.definitions import sql_definition
from cryoledger.llm.quality import (
    QUALITY_METRICS,
    BetaPrior,
    apply_host_rules,
    document_quality,
    evaluate_host_quality,
    with_quality_metrics,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    split_words,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_table, to_multiset


def measures(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    ngram_counts = Counter(tuple(words[n : n + 5]) for n in range(len(words) - 4))
    repeat_starts = [
        n for n in range(len(words) - 4) if ngram_counts[tuple(words[n : n + 5])] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        sum(
            bool(split_words(line)) and line in lines[:n]
            for n, line in enumerate(lines)
        ),
        len({n + k for n in repeat_starts for k in range(5)}),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    noise = [
        "".join(rng.choices(["a ", "a ", "A ", "b\n", "#<", "\r"], k=80))
        for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 5,
        "x " * 6,
        *noise,
        noise[0],
        (random_text(rng, 40_000) + " ") * 2,
    ]
    metrics = with_quality_metrics(
        make_documents(spark, [(None, text) for text in texts])
    )
    assert to_multiset(metrics.select(*QUALITY_METRICS)) == to_multiset(
        map(measures, texts)
    )


def test_sample_corpus_metrics_match_sql_definition(spark, data_root):
    data_dir = data_root / "sf0.001"
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = conn.sql(sql_definition("document_measures")).to_arrow_table()
    assert_same_table(
        document_quality(spark, str(data_dir)).select(expected.schema.names), expected
    )


def test_base_rule_boundary_values(spark):
    rng = random.Random(2)
    repeated_ngram = "a b c d e a b c d e "
    texts = [
        random_text(rng, 9),
        random_text(rng, 10),
        repeated_ngram + random_text(rng, 40),
        repeated_ngram + random_text(rng, 39),
    ]
    result = apply_host_rules(
        with_quality_metrics(make_documents(spark, enumerate(texts)))
    )
    assert sorted(result.select("doc_id", "base_failed", "kept").collect()) == [
        (0, True, False),
        (1, False, True),
        (2, False, True),
        (3, True, False),
    ]


def test_rejects_low_quality_host_unless_sample_is_small(spark, as_if_large):
    rng = random.Random(3)
    hosts = {f"good{n}": (n % 4, 20) for n in range(40)}
    hosts |= {"spam": (80, 20), "tiny": (2, 1), None: (30, 1)}
    rows = [
        (0, random_text(rng, 3 if n < n_failing else 30), host)
        for host, (n_failing, n_passing) in hosts.items()
        for n in range(n_failing + n_passing)
    ]
    result = apply_host_rules(with_quality_metrics(make_documents(spark, rows)))
    retained_counts = dict(result.groupBy("source").agg(F.count_if("kept")).collect())
    assert retained_counts == {
        host: 0 if host == "spam" else n_passing
        for host, (_, n_passing) in hosts.items()
    }


def test_recovers_beta_prior_from_simulated_hosts():
    rng = np.random.default_rng(4)
    sizes = rng.integers(1, 40, 50_000)
    rates = rng.binomial(sizes, rng.beta(3, 9, len(sizes))) / sizes
    prior = BetaPrior.from_moments(rates.mean(), rates.var(), (1 / sizes).mean())
    assert (prior.mean, prior.strength) == pytest.approx((0.25, 12), rel=0.06)


def test_hosts_can_be_parsed_from_urls(spark):
    rows = [
        (1, "a", "http://a.example/x"),
        (2, "b", "https://a.example/y"),
        (3, "c", "no url"),
    ]
    host = F.try_parse_url("source", F.lit("HOST"))
    hosts = evaluate_host_quality(
        with_quality_metrics(make_documents(spark, rows)), host
    )
    assert hosts.select("host", "too_short", "host_rejected").collect() == [
        ("a.example", 2, False)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_empty_input_and_conflicting_columns(spark, rows):
    docs = with_conflicting_columns(
        make_documents(spark, rows), "host", "kept", "n_words", "measures", "documents"
    )
    result = apply_host_rules(with_quality_metrics(docs))
    assert result.select("host", "n_words", "kept").collect() == [
        ("mine", 0, False)
    ] * len(rows)
