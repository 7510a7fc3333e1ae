"""Data dictionaries that declare the fields and types of the full exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.functions.codes import map_lookup
from cryoledger.plans.bank import Biobank
from cryoledger.plans.deliveries.layouts import EXPORTS

# Maps each supported data dictionary type name to its Spark type.
FIELD_TYPES = {
    "int": "bigint",
    "int64": "bigint",
    "float": "double",
    "float64": "double",
    "bool": "boolean",
    "datetime64[ns]": "timestamp_ntz",
    "object": "string",
    "str": "string",
    "category": "string",
}

# Export name -> field name -> Spark type (None if unknown), with fields in data dictionary order.
ExportTypes = dict[str, dict[str, str | None]]


def get_declared_fields(dictionary: DataFrame) -> DataFrame:
    """Deduplicate to one row per export and field, keeping the last declaration."""
    return (
        dictionary.filter("field_name IS NOT NULL")
        .groupBy("export_name", "field_name")
        .agg(
            F.max_by("dtype", "line_no").alias("dtype"),
            F.count("*").alias("declarations"),
            F.min("line_no").alias("first_line"),
        )
        .withColumn("field_type", map_lookup("dtype", FIELD_TYPES))
    )


def load_types(dictionary: DataFrame) -> ExportTypes:
    """Collect the four export schemas: one entry per column, regardless of export row counts."""
    fields = get_declared_fields(dictionary.filter(F.col("export_name").isin(*EXPORTS)))
    types: ExportTypes = {export: {} for export in EXPORTS}
    for field in sorted(fields.collect(), key=lambda field: field.first_line):
        types[field.export_name][field.field_name] = field.field_type
    return types


def export_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data dictionaries as schemas; ``field_type`` is null for unknown type names."""
    fields = get_declared_fields(Biobank(spark, data_dir).table("export_dictionary"))
    return fields.select(
        "export_name", "field_name", "dtype", "field_type", "declarations"
    )
