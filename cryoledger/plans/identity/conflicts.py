"""Checks for ambiguous or inconsistent patient ids, medical record numbers (MRNs) and names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.functions.parsing import whole_number
from cryoledger.functions.text import normalize_full_name
from cryoledger.operators.joins import balanced_join
from cryoledger.operators.projection import union_by_name
from cryoledger.plans.bank import Biobank


def _with_group_count(df: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    """Add each group's row count without using a window. Rows with null keys get a null count."""
    group_counts = df.groupBy(keys).agg(F.count("*").alias(count_col))
    return balanced_join(df, group_counts, keys, "left", few_on_right=True)


def count_mrn_variants(id_key: DataFrame) -> DataFrame:
    """Parse each distinct MRN as a number and count the string variants of that number."""
    mrns = (
        id_key.select("mrn")
        .dropna()
        .distinct()
        .withColumn("mrn_number", whole_number("mrn"))
    )
    return _with_group_count(mrns, ["mrn_number"], "spellings").selectExpr(
        "mrn", "mrn_number", "string(mrn_number) AS mrn_text", "spellings"
    )


def find_ambiguous_patients(id_key: DataFrame) -> DataFrame:
    """Find pids that are duplicated, or that share an MRN or full name with another pid."""
    patients = id_key.filter("pid IS NOT NULL")

    def count_pids_per_key(keys: list[str], count_col: str) -> DataFrame:
        patient_keys = patients.select("pid", *keys).dropna().distinct()
        return _with_group_count(patient_keys, keys, count_col).select("pid", count_col)

    metric_dfs = [
        patients.selectExpr("pid", "true AS listed"),
        count_pids_per_key(["mrn"], "same_mrn"),
        count_pids_per_key(["first_name", "last_name"], "same_name"),
    ]
    return (
        union_by_name(metric_dfs)
        .groupBy("pid")
        .agg(
            F.count("listed").alias("key_rows"),
            F.count("same_mrn").alias("mrn_count"),
            F.expr("coalesce(max(same_mrn), 0) AS pids_per_mrn"),
            F.expr("coalesce(max(same_name), 0) AS pids_per_name"),
        )
        .filter("greatest(key_rows, mrn_count, pids_per_mrn, pids_per_name) > 1")
    )


def find_name_mismatches(consent_entries: DataFrame, id_key: DataFrame) -> DataFrame:
    """Find consent log names that match none of the patient's registry names.

    Patients with no registry name are excluded. ``registry_name`` is the patient's alphabetically
    first registry name. ``only_layout`` is true if the logged name differs from one of their
    registry names only in case and whitespace.
    """
    name_cols = ["first_name", "last_name"]
    registry_names = id_key.select("pid", *name_cols).dropna().distinct()
    example_names = registry_names.groupBy("pid").agg(
        F.min(F.concat_ws(" ", *name_cols)).alias("registry_name")
    )
    normalized_names = registry_names.select(
        "pid", normalize_full_name(*name_cols).alias("folded")
    ).distinct()
    return (
        consent_entries.select("pid", *name_cols)
        .dropna()
        .distinct()
        .join(registry_names, ["pid", *name_cols], "left_anti")
        .withColumn("folded", normalize_full_name(*name_cols))
        .join(
            normalized_names.withColumn("alike", F.lit(True)), ["pid", "folded"], "left"
        )
        .transform(balanced_join, example_names, ["pid"], few_on_right=True)
        .selectExpr(
            "pid", *name_cols, "registry_name", "alike IS NOT NULL AS only_layout"
        )
    )


def mrn_as_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert MRNs between string and numeric form, and count the string variants of each."""
    return count_mrn_variants(Biobank(spark, data_dir).id_key())


def identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List patients whose id, MRN or name is ambiguous as a lookup or join key."""
    return find_ambiguous_patients(Biobank(spark, data_dir).id_key())


def name_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List patients whose name differs between the consent log and the registries.

    Schedules are matched against the log and requests against the registries, so each spelling
    matches the patient in only one of the two sources.
    """
    bank = Biobank(spark, data_dir)
    return find_name_mismatches(bank.consent_entries(), bank.id_key())
