"""Resolve the PIDs, medical record numbers (MRNs) and names in lookup requests to patient IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.functions.text import split_lines, split_name
from cryoledger.operators.joins import balanced_join
from cryoledger.operators.projection import union_by_name
from cryoledger.operators.sizing import can_broadcast
from cryoledger.plans.bank import Biobank
from cryoledger.workspace import materialize, materialize_together

ID_KINDS = ("PID", "MRN", "Names")
_NAME_COLUMNS = ["first_name", "last_name"]


def count_unknown_id_kinds(requests: DataFrame) -> DataFrame:
    """Count IDs with a null or unsupported ``id_kind``, per request and kind."""
    is_unknown = F.isnull("id_kind") | ~F.col("id_kind").isin(*ID_KINDS)
    return (
        requests.filter(is_unknown)
        .groupBy("request_id", "id_kind")
        .agg(F.count("*").alias("ids"))
    )


def match_mrns(requests: DataFrame, id_key: DataFrame) -> DataFrame:
    """Match MRNs as exact strings, returning one row per request and matching identity row."""
    requested = requests.filter("id_kind = 'MRN'").selectExpr(
        "request_id", "id_text AS mrn"
    )
    patients = id_key.select("mrn", "pid")
    matched = balanced_join(
        patients, requested.distinct(), ["mrn"], right_like=requested
    )
    return matched.select("request_id", "mrn", "pid")


def _parse_requested_names(requests: DataFrame) -> DataFrame:
    name_requests = requests.filter("id_kind = 'Names'")
    lines = name_requests.select(
        "request_id", F.explode(split_lines("id_text")).alias("line")
    )
    return lines.select("request_id", *split_name("line"))


def _build_name_combinations(requested: DataFrame, known: DataFrame) -> DataFrame:
    """Build candidate pairs of each request's first and last names, including all in ``known``.

    Each requested surname is joined to either the request's first names or the first names known
    for that surname, whichever set is smaller. Always using the former would be quadratic for a
    long request, and always using the latter would be quadratic for a common surname.
    """
    first_names = requested.select("request_id", "first_name").distinct()
    tables = [
        known,
        first_names,
        requested.select("request_id", "last_name").distinct(),
        known.groupBy("last_name").agg(F.count("*").alias("known_options")),
        first_names.groupBy("request_id").agg(F.count("*").alias("asked_options")),
    ]
    if not can_broadcast(requested, known):
        tables = materialize_together(*tables)
    known, first_names, surnames, counts_by_surname, counts_by_request = tables
    with_counts = surnames
    for counts, join_key in [
        (counts_by_surname, "last_name"),
        (counts_by_request, "request_id"),
    ]:
        with_counts = balanced_join(
            with_counts, counts, [join_key], few_on_right=True, left_like=surnames
        )
    surnames = materialize(
        with_counts.selectExpr(
            "request_id", "last_name", "known_options > asked_options AS is_common"
        )
    )
    common = balanced_join(surnames.filter("is_common"), first_names, ["request_id"])
    rare = balanced_join(known, surnames.filter("NOT is_common"), ["last_name"])
    return union_by_name(
        [common, rare.join(first_names, ["request_id", "first_name"])]
    ).drop("is_common")


def match_names(
    requests: DataFrame, id_key: DataFrame, paired: bool = False
) -> DataFrame:
    """Return one row per request and identity row whose first and last name were both requested.

    Unless ``paired`` is set, the two may come from different lines: a request for Ann Lee and
    Bo De Vos also matches Ann De Vos, a different patient.
    """
    requested = _parse_requested_names(requests)
    names = (
        requested.distinct()
        if paired
        else _build_name_combinations(
            requested, id_key.select(_NAME_COLUMNS).distinct()
        )
    )
    matched = balanced_join(id_key.select(*_NAME_COLUMNS, "pid"), names, _NAME_COLUMNS)
    return matched.select("request_id", *_NAME_COLUMNS, "pid")


def audit_name_matches(requests: DataFrame, id_key: DataFrame) -> DataFrame:
    """For each patient found by `match_names`, count the request lines with their full name."""
    patients = materialize(id_key.select(*_NAME_COLUMNS, "pid").dropna().distinct())
    requested = _parse_requested_names(requests)
    line_counts = requested.groupBy("request_id", *_NAME_COLUMNS).count()
    exact_matches = balanced_join(
        line_counts, patients, _NAME_COLUMNS, left_like=requested
    )
    return (
        union_by_name([match_names(requests, patients), exact_matches])
        .groupBy("request_id", "pid")
        .agg(F.expr("coalesce(sum(count), 0) AS matching_lines"))
        .selectExpr(
            "request_id", "pid", "matching_lines > 0 AS asked_for", "matching_lines"
        )
    )


def resolve_requested_patients(
    requests: DataFrame, id_key: DataFrame, paired: bool = False
) -> DataFrame:
    """Return the distinct ``(request_id, pid)`` pairs requested by PID, MRN or name."""
    matches = [
        requests.filter("id_kind = 'PID'"),
        match_mrns(requests, id_key),
        match_names(requests, id_key, paired),
    ]
    return materialize(
        union_by_name(df.select("request_id", "pid") for df in matches)
        .dropna()
        .distinct()
    )


def find_unresolved_ids(
    requests: DataFrame, id_key: DataFrame, filled_slots: DataFrame
) -> DataFrame:
    """Return each request's distinct PIDs, MRNs and non-blank name lines that match no patient.

    A PID with aliquots counts as resolved, since looking them up requires no identity row.
    """
    id_texts = F.expr(
        "CASE id_kind WHEN 'PID' THEN array(string(pid)) WHEN 'MRN' THEN array(id_text) END"
    )
    requested = (
        requests.filter(F.col("id_kind").isin(*ID_KINDS))
        .select(
            "request_id",
            "id_kind",
            F.explode(F.coalesce(id_texts, split_lines("id_text"))),
        )
        .toDF("request_id", "id_kind", "id_text")
        .filter("id_text <> ''")
        .distinct()
    )
    known = (
        id_key.filter("pid IS NOT NULL")
        .selectExpr(
            """stack(4,
                'PID', string(pid),
                'MRN', mrn,
                'Names', first_name || ' ' || last_name,
                'Names', IF(last_name = '', first_name, NULL)
            ) AS (id_kind, id_text)""",
            "first_name",
        )
        # Lines are split on the first space, so a first name containing a space can never match.
        .filter("id_kind <> 'Names' OR NOT contains(first_name, ' ')")
        .selectExpr("id_kind", "id_text", "true AS found")
        .union(filled_slots.selectExpr("'PID'", "string(pid)", "true"))
        .distinct()
    )
    joined = balanced_join(
        requested, known, ["id_kind", "id_text"], "left", few_on_right=True
    )
    return joined.filter("found IS NULL").select(requested.columns)


def resolve_by_mrn(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Resolve each request's medical record numbers to patient IDs."""
    bank = Biobank(spark, data_dir, store_dir)
    return match_mrns(bank.table("lookup_requests"), bank.snapshot("id_key"))


def resolve_by_names(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Resolve each request's names to patient IDs, matching first and last names independently."""
    bank = Biobank(spark, data_dir, store_dir)
    return match_names(bank.table("lookup_requests"), bank.snapshot("id_key"))


def resolve_by_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish full-name matches from matches that only combine names from different lines."""
    bank = Biobank(spark, data_dir)
    return audit_name_matches(bank.table("lookup_requests"), bank.id_key())


def unresolved_request_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each request's IDs and names found in neither the registries nor the freezer inventory.

    Lookups silently skip them, which a requester could mistake for a patient with no samples.
    """
    bank = Biobank(spark, data_dir)
    return find_unresolved_ids(
        bank.table("lookup_requests"), bank.id_key(), bank.filled_slots()
    )
