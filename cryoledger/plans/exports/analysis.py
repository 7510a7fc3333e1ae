"""Column profiling and patient-level rollups of the typed exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.plans.bank import Biobank
from cryoledger.plans.exports.conversion import (
    VALUE_COLUMNS,
    load_export_files,
    get_valid_records,
    unpivot_records,
    typed_field,
)


def profile_columns(cells: DataFrame) -> DataFrame:
    """Profile long-format cells per export and field: total, null and distinct counts, min, max."""
    all_null_sql = " AND ".join(f"{name} IS NULL" for name in VALUE_COLUMNS.values())
    numeric_value = F.coalesce("double_value", "long_value")
    return (
        cells.groupBy("export_name", "field_name", *VALUE_COLUMNS.values())
        .count()
        .groupBy("export_name", "field_name")
        .agg(
            F.sum("count").alias("cells"),
            F.expr(f"sum(IF({all_null_sql}, count, 0)) AS null_cells"),
            F.expr(f"count_if(NOT ({all_null_sql})) AS distinct_values"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            F.min("time_value").alias("min_time"),
            F.max("time_value").alias("max_time"),
        )
    )


def roll_up_patients(records: DataFrame) -> DataFrame:
    """Return one row per patient in export p, aggregating their records from the other exports.

    The exports are already unioned, so a single aggregation replaces three joins.
    """

    def get_export_field(export: str, header: str, field_type: str) -> Column:
        return F.when(
            F.col("export_name") == export, typed_field(header, field_type)
        ).alias(header)

    return (
        records.select(
            "export_name",
            typed_field("PID", "bigint").alias("pid"),
            get_export_field("d", "DxDate", "timestamp_ntz"),
            get_export_field("d", "Grade", "bigint"),
            get_export_field("v", "VisitDate", "timestamp_ntz"),
            get_export_field("v", "Marker", "double"),
            get_export_field("s", "Tubes", "bigint"),
        )
        .filter("pid IS NOT NULL")
        .groupBy("pid")
        .agg(
            F.expr("bool_or(export_name = 'p') AS listed"),
            F.expr("count_if(export_name = 'd') AS diagnoses"),
            F.expr("count_if(export_name = 'v') AS visits"),
            F.expr("count_if(export_name = 's') AS specimens"),
            F.min("DxDate").alias("first_dx_date"),
            F.max("Grade").alias("top_grade"),
            F.expr(
                """(max(struct(VisitDate, Marker))
                    FILTER (WHERE VisitDate IS NOT NULL AND Marker IS NOT NULL)).Marker"""
            ).alias("latest_marker"),
            F.sum("Tubes").alias("tubes"),
        )
        .filter("listed")
        .drop("listed")
    )


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the typed exports: completeness, distinct values and range."""
    records = get_valid_records(load_export_files(Biobank(spark, data_dir)))
    return profile_columns(unpivot_records(records))


def export_patient_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the patient, diagnosis, visit and specimen exports into one row per patient."""
    return roll_up_patients(
        get_valid_records(load_export_files(Biobank(spark, data_dir)))
    )
