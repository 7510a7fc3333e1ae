"""Probabilistic record linkage for duplicate patients not linked by a medical record number (MRN).

Pairs are scored as in Fellegi and Sunter, "A Theory for Record Linkage" (1969): each field adds
the log ratio of the probability of its agreement level among matches (m) and non-matches (u). The
u-probabilities come from value frequencies in the registry, so a rare name gets a high weight and
a placeholder name or birth date almost none.

People with the same name, birth date and sex share a *profile*, represented by its minimum pid.
The other members are paired only with that pid, so the output grows linearly with the number of
people even if many of them share a profile.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.functions.edits import bounded_edit_distance
from cryoledger.functions.text import normalize_full_name
from cryoledger.operators.joins import balanced_join
from cryoledger.operators.projection import union_by_name
from cryoledger.operators.similarity import fuzzy_join, fuzzy_self_join
from cryoledger.plans.bank import Biobank
from cryoledger.plans.identity.clusters import find_pid_aliases
from cryoledger.workspace import materialize, materialize_with_metrics

# Profile attributes whose value frequencies in the registry affect the match weight.
_MATCH_ATTRIBUTES = {
    "name": "{0}.name",
    "first_name": "substring_index({0}.name, ' ', 1)",
    "last_name": "substring_index({0}.name, ' ', -1)",
    "birth_date": "{0}.birth_date",
    "sex": "{0}.sex",
}

# A birth date has five typo variants: off by a day or a year either way, or day and month swapped.
_DATE_TYPO_VARIANTS = 5


@dataclass(frozen=True)
class ErrorRates:
    """Assumed data entry error rates in the registries, as fractions of duplicate records."""

    # Fraction of people with a duplicate record that is not linked by an MRN.
    duplicates: float = 0.05
    name_one_edit: float = 0.04
    name_two_edits: float = 0.01
    birth_date_slip: float = 0.01
    wrong_sex: float = 0.005


def _build_person_profiles(id_key: DataFrame) -> DataFrame:
    """Return each person's distinct profiles, keyed by the minimum pid of their cluster."""
    name = normalize_full_name("first_name", "last_name").alias("name")
    records = id_key.dropna(subset=["pid", "first_name", "last_name"]).select(
        "pid", F.struct(name, "birth_date", "sex").alias("profile")
    )
    return (
        balanced_join(
            records, find_pid_aliases(id_key), ["pid"], "left", few_on_right=True
        )
        .selectExpr("coalesce(person_id, pid) AS pid", "profile")
        .filter("profile.name <> ''")
        .distinct()
    )


def _find_similar_key_pairs(keys: DataFrame) -> DataFrame:
    """Return candidate pairs of ``(name, birth_date)`` keys as ``a_key`` and ``b_key``.

    The names are within edit distance 2, and the dates are equal, one typo apart or missing. A key
    with several ``profiles`` is paired with itself.
    """
    date_variants = keys.dropna().selectExpr(
        "name",
        "birth_date",
        "profiles",
        """explode(array_distinct(array_compact(array(
            birth_date,
            date_add(birth_date, 1),
            add_months(birth_date, 12),
            CASE WHEN day(birth_date) < month(birth_date)
                 THEN make_date(year(birth_date), day(birth_date), month(birth_date)) END
        )))) AS variant""",
    )
    fuzzy_name_matches = materialize(
        fuzzy_self_join(date_variants, "name", same=["variant"])
    ).selectExpr("variant", "stack(2, probe, target, target, probe) AS (name, other)")
    exact_name_matches = (
        date_variants.groupBy("variant", "name")
        .agg(
            F.collect_list("birth_date").alias("dates"),
            F.sum("profiles").alias("profiles"),
        )
        .filter("profiles > 1")
        .selectExpr("variant", "name", "explode(dates) AS birth_date")
    )
    dated_pairs = union_by_name(
        [
            fuzzy_name_matches.join(date_variants, ["variant", "name"]),
            exact_name_matches,
        ]
    ).selectExpr(
        "struct(name, birth_date) AS a_key",
        "struct(coalesce(other, name) AS name, variant AS birth_date) AS b_key",
    )
    undated_names = keys.filter("birth_date IS NULL").selectExpr("name AS probe")
    target_keys = keys.selectExpr("name AS target", "struct(name, birth_date) AS b_key")
    # Every name is a target here, so use five segments (10 hashes per name) instead of eight (28).
    similar_names = fuzzy_join(
        undated_names, target_keys.select("target").distinct(), segments=5
    )
    undated_pairs = balanced_join(target_keys, similar_names, ["target"]).selectExpr(
        "struct(probe AS name, date(NULL) AS birth_date) AS a_key", "b_key"
    )
    return union_by_name([dated_pairs, undated_pairs])


def _find_candidate_pairs(people: DataFrame) -> DataFrame:
    """Find pid pairs whose profiles ``a`` and ``b`` approximately match on name and birth date."""
    profiles = materialize(
        people.groupBy("profile").agg(
            F.min("pid").alias("pid"), F.count("*").alias("people")
        )
    )
    keys = materialize(
        profiles.groupBy("profile.name", "profile.birth_date").agg(
            F.count("*").alias("profiles")
        )
    )

    def alias_profiles(side: str) -> DataFrame:
        key_expr = f"struct(profile.name, profile.birth_date) AS {side}_key"
        return profiles.selectExpr(key_expr, f"pid AS {side}_pid", f"profile AS {side}")

    pairs_with_b = balanced_join(
        _find_similar_key_pairs(keys), alias_profiles("b"), ["b_key"], few_on_right=True
    )
    similar_pairs = balanced_join(
        pairs_with_b, alias_profiles("a"), ["a_key"], few_on_right=True
    )
    shared_profiles = materialize(
        profiles.filter("people > 1").selectExpr("pid AS a_pid", "profile AS a")
    )
    members = people.selectExpr("pid AS b_pid", "profile AS a", "profile AS b")
    identical_pairs = balanced_join(members, shared_profiles, ["a"], few_on_right=True)
    return (
        union_by_name([similar_pairs, identical_pairs])
        .selectExpr(
            "least(a_pid, b_pid) AS pid",
            "greatest(a_pid, b_pid) AS other_pid",
            "a",
            "b",
        )
        .filter("pid < other_pid")
    )


def _unpivot_attributes_expr(*profile_cols: str) -> str:
    """Build a SQL expression that unpivots profile attributes into ``(trait, value)`` rows."""
    rows = [
        f"'{attr}', xxhash64({template.format(profile_col)})"
        for profile_col in profile_cols
        for attr, template in _MATCH_ATTRIBUTES.items()
    ]
    return f"stack({len(rows)}, {', '.join(rows)}) AS (trait, value)"


def _with_value_frequencies(pairs: DataFrame, people: DataFrame) -> DataFrame:
    """Add a column per attribute with the count of the more frequent of the pair's two values."""
    value_counts = (
        people.selectExpr(_unpivot_attributes_expr("profile"))
        .groupBy("trait", "value")
        .count()
    )
    pair_values = pairs.selectExpr("*", _unpivot_attributes_expr("a", "b"))
    return (
        balanced_join(pair_values, value_counts, ["trait", "value"], few_on_right=True)
        .groupBy(pairs.columns)
        .agg(
            *(
                F.expr(f"max(count) FILTER (WHERE trait = '{attr}') AS {attr}")
                for attr in _MATCH_ATTRIBUTES
            )
        )
    )


def _compute_match_weights(
    pairs: DataFrame, population: int, rates: ErrorRates
) -> DataFrame:
    """Compare each pair's profiles field by field and sum the log2 likelihood ratios."""
    name_error_rates = (rates.name_one_edit, rates.name_two_edits)
    date_error_rate = rates.birth_date_slip
    sex_error_rate = rates.wrong_sex
    # Estimate the full name's frequency among non-matches as the greater of its expected count if
    # first and last names are independent, and its observed count excluding this pair.
    name_frequency = f"greatest(first_name / {population} * last_name, name - 2)"
    ratios = [
        f"get(array{(1 - sum(name_error_rates), *name_error_rates)}, name_edits) / {name_frequency}",
        f"get(array({date_error_rate / _DATE_TYPO_VARIANTS}D, {1 - date_error_rate}D), int(same_birth_date)) / birth_date",
        f"get(array({sex_error_rate}D, {1 - sex_error_rate}D), int(same_sex)) / sex",
    ]
    weight_expr = " + ".join(
        f"coalesce(log2({ratio} * {population}), 0)" for ratio in ratios
    )
    return pairs.select(
        "*",
        bounded_edit_distance("a.name", "b.name").alias("name_edits"),
        F.expr("a.birth_date = b.birth_date AS same_birth_date"),
        F.expr("a.sex = b.sex AS same_sex"),
    ).withColumn("match_weight", F.expr(weight_expr))


def score_duplicates(id_key: DataFrame, rates: ErrorRates = ErrorRates()) -> DataFrame:
    """Return candidate duplicate pairs ``(pid, other_pid)`` with a ``match_probability``.

    A missing birth date or sex contributes zero weight. If a person has several profiles, the
    best-scoring one is used.

    People with the same profile have their minimum pid as ``lookalike_group``. Any two members of
    a group score the same as its listed pairs, and a pair with that pid applies to the whole group.
    """
    people, metrics = materialize_with_metrics(
        _build_person_profiles(id_key), F.count("*").alias("people")
    )
    population = max(metrics["people"], 1)
    pairs = _with_value_frequencies(materialize(_find_candidate_pairs(people)), people)
    match_details = F.struct(
        "match_weight", "name_edits", "same_birth_date", "same_sex"
    )
    prior_odds = 2 * rates.duplicates / population
    return (
        _compute_match_weights(pairs, population, rates)
        .groupBy("pid", "other_pid")
        .agg(F.max(match_details).alias("best"), F.expr("bool_or(a = b) AS look_alike"))
        .selectExpr(
            "pid",
            "other_pid",
            "best.name_edits",
            "best.same_birth_date",
            "best.same_sex",
            "best.match_weight",
            f"1 / (1 + pow(2, -best.match_weight) / {prior_odds}D) AS match_probability",
            "IF(look_alike, pid, NULL) AS lookalike_group",
        )
    )


def probabilistic_patient_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score potential duplicate patients by name, birth date and sex."""
    return score_duplicates(Biobank(spark, data_dir).id_key())
