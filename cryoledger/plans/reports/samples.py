"""Sample collection over time.

A sample is a distinct combination of patient, collection timestamp and processing type in the
draws. It is counted under each of the patient's tracked cancer types, regardless of consent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.operators.joins import balanced_join
from cryoledger.operators.numbering import with_group_row_number
from cryoledger.operators.series import cumulative_counts
from cryoledger.plans.bank import Biobank
from cryoledger.protocol import CONTROL, DISEASES, PROCESSING_TYPES

_SERIES_KEYS = ["cancer_type", "proc_type"]
_NOT_CONTROL = f"cancer_type <> '{CONTROL}'"


def get_distinct_samples(draws: DataFrame, tracking: DataFrame) -> DataFrame:
    """Return distinct ``(cancer_type, proc_type, collection_date, pid)`` rows with no nulls."""
    valid_draws = draws.select("pid", "proc_type", "collection_date").dropna()
    diagnoses = tracking.select("pid", "cancer_type").dropna().distinct()
    joined = balanced_join(valid_draws, diagnoses, ["pid"], few_on_right=True)
    return joined.select(*_SERIES_KEYS, "collection_date", "pid").distinct()


def get_earliest_samples(draws: DataFrame, tracking: DataFrame) -> DataFrame:
    """Return each patient's earliest sample per processing type.

    Patients with several cancer types are assigned the one that sorts first by name.
    """
    first_draws = (
        draws.dropna(subset=["pid", "proc_type"])
        .groupBy("pid", "proc_type")
        .agg(F.min("collection_date").alias("collection_date"))
    )
    first_diagnoses = (
        tracking.dropna(subset="cancer_type")
        .groupBy("pid")
        .agg(F.min("cancer_type").alias("cancer_type"))
    )
    return first_draws.join(first_diagnoses, "pid").select(
        "pid", "proc_type", "cancer_type", "collection_date"
    )


def compute_cumulative_samples(
    samples: DataFrame, output_col: str = "cumulative_samples"
) -> DataFrame:
    """Compute cumulative sample counts by day. Controls contribute dates but have no series."""
    events = samples.withColumn("collection_day", F.to_date("collection_date"))
    return cumulative_counts(events, _SERIES_KEYS, "collection_day", output_col).filter(
        _NOT_CONTROL
    )


def pivot_by_series(sample_counts: DataFrame) -> DataFrame:
    """Pivot to a row per day and a column per disease and standard type, e.g. ``renal_serum``."""
    agg_exprs = [
        F.expr(f"""max(cumulative_samples) FILTER (
                WHERE cancer_type = '{disease}' AND proc_type = '{proc_type}'
            ) AS {disease.lower()}_{type_column}""")
        for disease in DISEASES
        for type_column, proc_type in PROCESSING_TYPES.items()
    ]
    return sample_counts.groupBy("collection_day").agg(*agg_exprs)


def with_running_count(samples: DataFrame) -> DataFrame:
    """Drop controls and add a ``running_count`` per series, ordered by collection time and PID."""
    non_controls = samples.filter(_NOT_CONTROL)
    return with_group_row_number(
        non_controls, _SERIES_KEYS, ["collection_date", "pid"], "running_count"
    )


def sample_curves(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return cumulative sample counts by day, cancer type and processing type."""
    return compute_cumulative_samples(
        get_distinct_samples(
            *Biobank(spark, data_dir, store_dir).snapshots("draws", "tracking")
        )
    )


def sample_curves_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the sample curves to one column per disease and processing type for charting."""
    bank = Biobank(spark, data_dir)
    return pivot_by_series(
        compute_cumulative_samples(
            get_distinct_samples(bank.draws(), bank.consent_entries())
        )
    )


def first_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's first sample of each processing type."""
    bank = Biobank(spark, data_dir)
    return get_earliest_samples(bank.draws(), bank.consent_entries())


def unique_sample_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative count of distinct patients with a sample of each type."""
    return compute_cumulative_samples(
        first_samples(spark, data_dir), "cumulative_patients"
    )


def sample_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the samples sequentially within each cancer type and processing type."""
    bank = Biobank(spark, data_dir)
    return with_running_count(
        get_distinct_samples(bank.draws(), bank.consent_entries())
    )
