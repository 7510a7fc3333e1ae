"""Tests for the models, including evaluation on held-out data."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from math import log
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from cryoledger.definitions import sql_definition
from cryoledger.plans.bank import Biobank
from cryoledger.plans.identity.linkage import (
    probabilistic_patient_linkage,
    score_duplicates,
)
from cryoledger.plans.models.segments import donor_segments, segment_donors
from cryoledger.plans.models.usage import UsageAssumptions
from tests.support.jobs import run_job
from tests.support.tables import (
    assert_same_table,
    to_multiset,
    records,
    run_sql,
    write_bank,
)


def beats_group_baseline(predictions: list[tuple]) -> bool:
    """Return whether predictions beat per-group training rates on held-out log-likelihood.

    Each prediction is a ``(group, held_out, trials, successes, p)`` tuple.
    """
    trials, successes = Counter(), Counter()
    for group, held_out, n, k, _ in predictions:
        if not held_out:
            trials[group] += n
            successes[group] += k
    log_likelihood_gain = 0.0
    for group, held_out, n, k, p in predictions:
        if held_out:
            baseline_rate = (successes[group] + 1) / (trials[group] + 2)
            log_likelihood_gain += k * log(p / baseline_rate) + (n - k) * log(
                (1 - p) / (1 - baseline_rate)
            )
    return log_likelihood_gain > 0


def test_consent_propensity_beats_per_staff_baseline(spark, data_root):
    rows = run_job("consent_propensity", spark, str(data_root / "sf0.1")).collect()
    predictions = [
        (r.consented_by, r.held_out, 1, r.consented, r.probability) for r in rows
    ]
    assert beats_group_baseline(predictions)
    assert len({(*row[2:6], row.probability) for row in rows}) == len(
        {row[2:6] for row in rows}
    )


def test_consent_propensity_scores_all_edge_case_visits(spark, odd_bank):
    expected = run_sql(
        odd_bank,
        f"""SELECT DISTINCT pid, initial_visit, clinic, cancer_type, medical_oncologist,
                   consented_by, consent_to_biorepository = 'Yes' AS consented,
                   initial_visit >= DATE '2023-07-01' AS held_out
            FROM ({sql_definition("build_tracking")})
            WHERE initial_visit IS NOT NULL AND consent_to_biorepository IS NOT NULL""",
    )
    scored_df = run_job("consent_propensity", spark, odd_bank)
    scored_df = scored_df.filter("probability > 0 AND probability < 1")
    assert_same_table(scored_df.drop("probability"), expected)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    entry = {
        "sheet": "Clinic A",
        "initial_visit": datetime(2023, 7, 1),
        "consented_by": "staff_1",
    }
    entries = [
        entry | {"pid": pid, "consent_to_biorepository": "1"} for pid in range(50)
    ]
    rows = run_job(
        "consent_propensity", spark, write_bank(tmp_path, consent_log=entries)
    ).collect()
    assert [row.probability for row in rows] == pytest.approx([0.5] * 50)


def test_use_model_beats_per_processing_type_baseline(spark, data_root):
    rows = run_job("aliquot_use_model", spark, str(data_root / "sf0.1")).collect()
    assert beats_group_baseline([(row.processing_type, *row[3:]) for row in rows])


def test_use_model_scores_all_edge_case_groups(spark, odd_bank):
    expected = run_sql(
        odd_bank,
        """SELECT disease_db, processing_type, last_day(collection_date) AS month_end,
                  month(collection_date) IN (3, 9) AS held_out, count(*) AS aliquots,
                  count(*) FILTER (availability_note LIKE '%Not Available%') AS used_count
           FROM box_slots
           WHERE pid IS NOT NULL AND disease_db IS NOT NULL AND processing_type IS NOT NULL
             AND collection_date IS NOT NULL
           GROUP BY ALL""",
    )
    scored_df = run_job("aliquot_use_model", spark, odd_bank)
    scored_df = scored_df.filter("use_probability > 0 AND use_probability < 1")
    assert_same_table(scored_df.drop("use_probability"), expected)


@pytest.mark.parametrize("bank", ["odd", "sf0.1"])
def test_donors_are_assigned_to_nearest_centroid(spark, odd_bank, data_root, bank):
    data_dir = odd_bank if bank == "odd" else str(data_root / bank)
    summary = sorted(
        to_multiset(run_sql(data_dir, sql_definition("patient_draw_summary")))
    )
    features = np.log1p([[count or 0 for count in row[3:8]] for row in summary])
    rows = sorted(donor_segments(spark, data_dir).collect())
    assert [row.pid for row in rows] == [row[0] for row in summary]

    segments = np.array([row.segment_no - 1 for row in rows])
    sizes = np.bincount(segments)
    assert (
        len(sizes) == 4
        and sizes.min() > 0
        and list(sizes) == sorted(sizes, reverse=True)
    )
    assert [row.segment_size for row in rows] == list(sizes[segments])

    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), segments]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    assert to_multiset(
        segment_donors(Biobank(spark, data_dir).draws().repartition(5))
    ) == to_multiset(rows)


def test_each_distinct_profile_gets_own_segment_when_fewer_than_k(spark, tmp_path):
    donations = [(7, "Serum"), (5, "Plasma"), (6, "Urine"), (8, None)]
    draws = [
        {"pid": pid, "proc_type": proc_type, "collection_date": "1/1/20"}
        for pid, proc_type in donations
    ]
    segments_df = donor_segments(spark, write_bank(tmp_path, blood_draws=draws))
    assert to_multiset(segments_df) == to_multiset(
        [(6, 1, 2, 0), (8, 1, 2, 0), (5, 2, 1, 0), (7, 3, 1, 0)]
    )


def test_linkage_finds_injected_duplicates_without_same_name_false_positives(
    spark, tmp_path
):
    # All patients are synthetic, and their duplicate records contain deliberate typos.
    rng = random.Random(8)

    def random_name() -> str:
        return "".join(rng.choices(ascii_lowercase, k=rng.randint(4, 9))).title()

    def random_birth_date() -> date:
        return date(rng.randint(1930, 1990), rng.randint(7, 12), rng.randint(1, 6))

    base_patients = [
        {
            "pid": n,
            "registry": "p",
            "mrn": f"{n + 1}",
            "first_name": random_name(),
            "last_name": random_name(),
        }
        | {"birth_date": random_birth_date(), "sex": rng.choice("MF")}
        for n in range(2000)
    ]
    perturbations = [
        lambda p: {},
        lambda p: {"last_name": p["last_name"].upper() + " "},
        lambda p: {"last_name": p["last_name"][1:]},
        lambda p: {
            "first_name": "x" + p["first_name"],
            "last_name": p["last_name"] + "é",
        },
        lambda p: {"birth_date": p["birth_date"] - timedelta(days=1)},
        lambda p: {
            "birth_date": date.fromisoformat(p["birth_date"].strftime("%Y-%d-%m"))
        },
        lambda p: {"birth_date": None},
        lambda p: {"sex": None},
    ]
    duplicates = [
        patient
        | {"pid": 10_000 + n, "mrn": "pending"}
        | perturbations[n % len(perturbations)](patient)
        for n, patient in enumerate(base_patients[:160])
    ]
    same_name = [
        patient | {"pid": 20_000 + n, "mrn": None, "birth_date": date(2001, 1, 20)}
        for n, patient in enumerate(base_patients[200:250])
    ]
    same_mrn = [
        patient | {"pid": 30_000 + n}
        for n, patient in enumerate(base_patients[300:310])
    ]
    placeholders = records(
        "pid registry first_name last_name birth_date",
        *((40_000 + n, "r", "No", "Name", date(1900, 1, 1)) for n in range(1000)),
        (None, "r", "No", "Name", None),
        (50_000, "r", None, None, None),
    )
    patients = base_patients + duplicates + same_name + same_mrn + placeholders
    data_dir = write_bank(tmp_path, registry_patients=patients)

    pairs = probabilistic_patient_linkage(spark, data_dir).collect()
    likely_matches = {pair[:2] for pair in pairs if pair.match_probability > 0.5}
    assert likely_matches == {(n, 10_000 + n) for n in range(160)}
    assert len(pairs) == len(likely_matches) + 999


def test_linkage_recovers_known_matches_when_mrns_are_masked(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    ground_truth = to_multiset(
        run_sql(data_dir, sql_definition("patient_identity_clusters"))
    )
    masked_df = Biobank(spark, data_dir).id_key().withColumn("mrn", F.lit("pending"))
    linked_pids = defaultdict(set)
    for pair in score_duplicates(masked_df).filter("match_probability > 0.5").collect():
        linked_pids[pair.pid] |= set(pair[:2])
        linked_pids[pair.other_pid] |= set(pair[:2])
    recovered = [
        bool(linked_pids[pid] & linked_pids[cluster_id])
        for pid, cluster_id, _ in ground_truth
        if pid != cluster_id
    ]
    assert sum(recovered) >= 0.9 * len(recovered) > 0


def test_linkage_scores_misspelled_names_with_missing_or_mistyped_birth_dates(
    spark, tmp_path
):
    # These patients are synthetic.
    patients = records(
        "pid registry first_name last_name birth_date",
        (1, "p", "Zed", "Quixley", None),
        (2, "p", "Zed", "Quixly", None),
        (3, "p", "Zed", "Quixleyy", date(1940, 5, 5)),
        (4, "p", "Bob", "Marlowe", date(1950, 3, 2)),
        (5, "p", "Bob", "Marlow", date(1950, 3, 1)),
        (6, "p", "Bob", "Marlo", date(1950, 2, 3)),
        (7, "p", "Bob", "Marlow", date(1970, 9, 9)),
        *((pid, "p", "Ann", "Lee", date(1960, 1, 1)) for pid in (10, 11, 12, 13)),
    )
    pairs_df = probabilistic_patient_linkage(
        spark, write_bank(tmp_path, registry_patients=patients)
    )
    columns = ("pid", "other_pid", "name_edits", "same_birth_date", "lookalike_group")
    assert to_multiset(pairs_df.select(*columns)) == to_multiset(
        [(1, 2, 1, None, None), (1, 3, 1, None, None), (2, 3, 2, None, None)]
        + [(4, 5, 1, False, None), (4, 6, 2, False, None)]
        + [(10, pid, 0, True, 10) for pid in (11, 12, 13)]
    )


def test_linkage_pairs_identical_names_despite_sex_mismatch_or_birth_date_typo(
    spark, as_if_large, tmp_path
):
    # These patients are synthetic.
    patients = records(
        "pid registry first_name last_name birth_date sex",
        (1, "p", "Kim", "Oakes", date(1950, 3, 2), "F"),
        (2, "p", "Kim", "Oakes", date(1950, 3, 2), "M"),
        (3, "p", "Lou", "Pryor", date(1961, 7, 9), None),
        (4, "p", "Lou", "Pryor", date(1961, 7, 9), None),
        (5, "p", "Lou", "Pryor", date(1962, 7, 9), "M"),
        (6, "p", "Lou", "Pryor", date(1980, 1, 1), "M"),
    )
    pairs_df = probabilistic_patient_linkage(
        spark, write_bank(tmp_path, registry_patients=patients)
    )
    columns = ("pid", "other_pid", "same_birth_date", "same_sex", "lookalike_group")
    assert to_multiset(pairs_df.select(*columns)) == to_multiset(
        [(1, 2, True, False, None), (3, 4, True, None, 3), (3, 5, False, None, None)]
    )


def test_use_model_can_fit_unadjusted_aliquot_counts_and_ages(spark, tmp_path):
    slots = records(
        "pid box disease_db processing_type collection_date availability_note",
        *[(1, "A", "Renal", "Serum", datetime(1950, 1, 1), "Not Available")] * 50,
        *[(1, "A", "Renal", "Serum", datetime(1980, 1, 1), None)] * 50,
    )
    data_dir = write_bank(tmp_path, box_slots=slots)

    def predict_probabilities(assumptions):
        scored_df = run_job(
            "aliquot_use_model", spark, data_dir, assumptions=assumptions
        )
        return [row.use_probability for row in scored_df.orderBy("month_end").collect()]

    assert predict_probabilities(UsageAssumptions()) == pytest.approx(
        [0.5, 0.5], abs=0.01
    )
    assert predict_probabilities(UsageAssumptions(0, None)) == pytest.approx(
        [1, 0], abs=0.1
    )
