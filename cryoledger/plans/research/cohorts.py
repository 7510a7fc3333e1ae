"""Cohort and specimen selection for research studies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.functions.codes import map_lookup
from cryoledger.functions.specimens import standardize_processing_type
from cryoledger.operators.joins import balanced_join
from cryoledger.operators.numbering import pair_by_rank
from cryoledger.plans.bank import Biobank
from cryoledger.plans.consent.history import consenting_patients
from cryoledger.protocol import CONTROL, DISEASES, PROCESSING_TYPES
from cryoledger.workspace import materialize


def count_stock_combinations(
    available_aliquots: DataFrame, consent_entries: DataFrame
) -> DataFrame:
    """Count consenting patients by cancer type and by the standard types they have in stock.

    ``patients`` counts those with exactly the flagged types; ``patients_at_least`` also includes
    supersets. Each combination is a five-bit mask, so there are at most 32 per cancer type.
    """
    bits = {proc_type: 1 << i for i, proc_type in enumerate(PROCESSING_TYPES.values())}
    stock_masks = available_aliquots.groupBy("pid").agg(
        F.bit_or(
            map_lookup(standardize_processing_type("processing_type"), bits)
        ).alias("types")
    )
    diagnoses = consent_entries.select("pid", "cancer_type").dropna().distinct()
    return (
        consenting_patients(consent_entries)
        .join(stock_masks, "pid", "left")
        .join(diagnoses, "pid")
        .groupBy("cancer_type", F.coalesce("types", F.lit(0)).alias("types"))
        .agg(F.count("*").alias("patients"))
        .groupBy("cancer_type")
        .agg(F.collect_list(F.struct("types", "patients")).alias("combinations"))
        .selectExpr("*", "inline(combinations)")
        .selectExpr(
            "cancer_type",
            *(
                f"types & {bits[t]} > 0 AS has_{name}"
                for name, t in PROCESSING_TYPES.items()
            ),
            "patients",
            """aggregate(combinations, 0L, (total, other) ->
                total + IF(other.types & types = types, other.patients, 0)
            ) AS patients_at_least""",
        )
    )


def match_controls(consent_entries: DataFrame, id_key: DataFrame) -> DataFrame:
    """Pair consenting cases with controls of the same sex and birth year, in PID order.

    A patient is eligible only if the registries agree on their sex and birth year.
    """
    demographics = (
        id_key.selectExpr("pid", "sex", "year(birth_date) AS year")
        .groupBy("pid")
        .agg(
            F.expr("IF(min(sex) = max(sex), min(sex), NULL) AS sex"),
            F.expr("IF(min(year) = max(year), min(year), NULL) AS birth_year"),
        )
        .dropna()
    )
    case_flags = (
        consent_entries.filter(F.col("cancer_type").isin(CONTROL, *DISEASES))
        .groupBy("pid")
        .agg(F.bool_or(F.col("cancer_type") != CONTROL).alias("is_case"))
    )
    eligible = materialize(
        consenting_patients(consent_entries)
        .join(case_flags, "pid")
        .join(demographics, "pid")
    )
    match_keys = ["sex", "birth_year"]
    cases = eligible.filter("is_case").selectExpr("pid AS case_pid", *match_keys)
    controls = eligible.filter("NOT is_case").selectExpr(
        "pid AS control_pid", *match_keys
    )
    pairs = pair_by_rank(cases, controls, match_keys, ["case_pid"], ["control_pid"])
    return pairs.select("case_pid", *match_keys, "control_pid")


def bracket_first_finding(
    mets_findings: DataFrame, available_aliquots: DataFrame
) -> DataFrame:
    """Find the nearest specimens before and on or after the first finding, per patient and type."""
    first_findings = (
        mets_findings.dropna(subset=["pid", "found_on"])
        .groupBy("pid")
        .agg(F.min("found_on").alias("first_found_on"))
    )
    aliquots = available_aliquots.selectExpr(
        "pid", "processing_type", "specimen_id", "date(collection_date) AS day"
    ).dropna()
    nearest_sql = "min(struct(abs(datediff(day, first_found_on)), specimen_id, day))"
    return (
        balanced_join(aliquots, first_findings, ["pid"], few_on_right=True)
        .groupBy("pid", "processing_type", "first_found_on")
        .agg(
            F.expr(f"{nearest_sql} FILTER (WHERE day < first_found_on) AS before"),
            F.expr(f"{nearest_sql} FILTER (WHERE day >= first_found_on) AS after"),
        )
        .selectExpr(
            "pid",
            "processing_type",
            "first_found_on",
            "before.day AS before_day",
            "before.specimen_id AS before_specimen",
            "after.day AS after_day",
            "after.specimen_id AS after_specimen",
        )
    )


def cohort_feasibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consenting patients of each cancer type by the sample types they have in stock."""
    bank = Biobank(spark, data_dir)
    return count_stock_combinations(bank.available_aliquots(), bank.consent_entries())


def matched_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match cancer patients 1:1 to control donors on sex and birth year, without replacement."""
    bank = Biobank(spark, data_dir)
    return match_controls(bank.consent_entries(), bank.id_key())


def samples_around_metastasis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest stored samples before and after each patient's first metastasis."""
    bank = Biobank(spark, data_dir)
    return bracket_first_finding(bank.table("mets_findings"), bank.available_aliquots())
