"""Cast the full exports to their data dictionary types and report conversion errors.

Each record's cells stay in a single array until the final step, so rejecting an entire record or
file does not require a shuffle.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.functions.codes import collection_literal
from cryoledger.functions.parsing import PARSERS
from cryoledger.operators.projection import union_by_name, with_column_evaluated_once
from cryoledger.plans.bank import Biobank
from cryoledger.plans.deliveries.layouts import EXPORT_FILES, file_letter
from cryoledger.plans.deliveries.loading import parse_files
from cryoledger.plans.exports.dictionary import ExportTypes, load_types
from cryoledger.sources.csv_files import explode_records
from cryoledger.sources.snapshots import Release
from cryoledger.workspace import materialize, run_concurrently

# Maps each data type to its value column in the long format.
VALUE_COLUMNS = {
    "bigint": "long_value",
    "double": "double_value",
    "boolean": "bool_value",
    "timestamp_ntz": "time_value",
    "string": "text_value",
}

# Lineage columns of a typed table: the source file, the record number and the file's headers.
_PROVENANCE = {"file_id": "_file_id", "record_no": "_record_no", "headers": "_headers"}


def parse_export_files(pieces: DataFrame, export_types: ExportTypes) -> DataFrame:
    """Select the parsed export files and add their declared ``types`` and ``header_faults``."""
    schemas = collection_literal(export_types, "map<string, map<string, string>>")
    return (
        pieces.filter(F.col("file_name").isin(*EXPORT_FILES))
        .withColumn("export_name", file_letter())
        .withColumn("declared", F.try_element_at(schemas, "export_name"))
        .selectExpr(
            "* EXCEPT (declared)",
            "transform(headers, header -> try_element_at(declared, header)) AS types",
            """transform(
                filter(headers, header ->
                    header IS NOT NULL AND try_element_at(declared, header) IS NULL),
                header -> struct(
                    header AS field_name,
                    IF(map_contains_key(declared, header), 'unknown_type', 'undeclared_field')
                        AS reason)
            ) AS header_faults""",
        )
    )


def _cast_cell(field_type: Column, text: Column) -> Column:
    values = [
        F.when(
            field_type == type_name,
            PARSERS[type_name](text) if type_name in PARSERS else text,
        )
        for type_name in VALUE_COLUMNS
    ]
    return F.struct(
        *(value.alias(name) for value, name in zip(values, VALUE_COLUMNS.values()))
    )


def _cast_records(files: DataFrame) -> DataFrame:
    """Return records with typed ``cells`` and the indexes of failed casts in ``bad_positions``."""
    records = explode_records(files.drop("header_faults"))
    all_null_sql = " AND ".join(
        f"cell.{name} IS NULL" for name in VALUE_COLUMNS.values()
    )
    return with_column_evaluated_once(
        records, "cells", F.zip_with("types", "fields", _cast_cell)
    ).selectExpr(
        "*",
        f"""array_compact(transform(cells, (cell, i) ->
            IF({all_null_sql} AND get(types, i) IS NOT NULL AND get(fields, i) IS NOT NULL, i, NULL)
        )) AS bad_positions""",
    )


def get_valid_records(files: DataFrame) -> DataFrame:
    """Return records with no cast failures, from files whose headers all have a known type."""
    validated_files = files.withColumn(
        "records", F.expr("IF(size(header_faults) = 0, records, NULL)")
    )
    return _cast_records(validated_files).filter("size(bad_positions) = 0")


def unpivot_records(records: DataFrame) -> DataFrame:
    """Unpivot valid records to long format: one row per record and header in its file."""
    return (
        records.selectExpr(
            "export_name",
            "file_id",
            "record_no",
            "inline(arrays_zip(headers, cells)) AS (field_name, cell)",
        )
        .filter("field_name IS NOT NULL")
        .select("export_name", "file_id", "record_no", "field_name", "cell.*")
    )


def typed_field(header: str, field_type: str) -> Column:
    """Return a valid record's value for ``header``, or null if missing or of another type."""
    position = F.array_position("headers", header).cast("int") - 1
    return F.get("cells", position)[VALUE_COLUMNS[field_type]]


def find_conversion_errors(files: DataFrame) -> DataFrame:
    """Return one row per untyped header (``record_no`` 0) and per cell that fails to cast.

    ``headers`` and ``fields`` contain the full raw record.
    """
    lineage_columns = ("site_id", "file_id", "export_name", "headers")
    header_errors = files.filter("records_before = 0").selectExpr(
        *lineage_columns, "0L AS record_no", "inline_outer(header_faults)"
    )
    cell_errors = (
        _cast_records(files)
        .selectExpr("*", "explode_outer(bad_positions) AS position")
        .selectExpr(
            *lineage_columns,
            "record_no",
            "get(headers, position) AS field_name",
            "'bad_value' AS reason",
            "get(fields, position) AS cell",
            "fields",
        )
    )
    return union_by_name([header_errors, cell_errors]).filter("field_name IS NOT NULL")


def _unique_column_names(fields: Iterable[str]) -> dict[str, str]:
    """Map each field to a unique column name.

    Spark is case-insensitive, so names that differ only by case get a suffix.
    """
    used_names = set(_PROVENANCE.values())
    column_names = dict.fromkeys(fields, "")
    for field in sorted(column_names):
        name = field
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        column_names[field] = name
    return column_names


def _drop_untyped_fields(field_types: dict[str, str | None]) -> dict[str, str]:
    return {
        field: field_type for field, field_type in field_types.items() if field_type
    }


def build_typed_table(
    records: DataFrame, field_types: dict[str, str | None]
) -> DataFrame:
    """Build a wide table from one export's valid records, with one column per typed field."""
    schema = _drop_untyped_fields(field_types)
    return records.select(
        *(F.col(source).alias(name) for source, name in _PROVENANCE.items()),
        *(
            typed_field(field, schema[field]).alias(name)
            for field, name in _unique_column_names(schema).items()
        ),
    )


def _cell_struct_sql(column: str, field_type: str) -> str:
    """Build SQL for a struct with ``column`` in the value field for its type and null elsewhere."""
    value_exprs = (
        f"CAST({column if value_type == field_type else 'NULL'} AS {value_type}) AS {name}"
        for value_type, name in VALUE_COLUMNS.items()
    )
    return f"struct({', '.join(value_exprs)})"


def unpivot_typed_table(
    table: DataFrame, export: str, field_types: dict[str, str | None]
) -> DataFrame:
    """Unpivot a typed table to one row per record and field present in its source file."""
    schema = _drop_untyped_fields(field_types)
    # Field names may contain any character, so use positional column names in the SQL.
    columns = [f"field_{position}" for position in range(len(schema))]
    cells_sql = ", ".join(
        map(_cell_struct_sql, columns, schema.values())
    ) or _cell_struct_sql("NULL", "string")
    return (
        table.toDF(*_PROVENANCE, *columns)
        .selectExpr(*_PROVENANCE, f"posexplode(array({cells_sql})) AS (position, cell)")
        .withColumn(
            "field_name",
            F.get(collection_literal(list(schema), "array<string>"), "position"),
        )
        .filter("array_contains(headers, field_name)")
        .select(
            F.lit(export).alias("export_name"),
            "file_id",
            "record_no",
            "field_name",
            "cell.*",
        )
    )


def write_typed_exports(
    release: Release, pieces: DataFrame, dictionary: DataFrame
) -> ExportTypes:
    """Write ``export_p`` through ``export_s`` and ``export_rejects``; return the schemas used.

    ``pieces`` holds the parsed chunks, partitioned by file name so that each export scans only its
    own files.
    """
    export_types = load_types(dictionary)
    files = parse_export_files(pieces, export_types)
    records = get_valid_records(files)

    def write_export(export: str) -> None:
        export_records = records.filter(F.col("export_name") == export)
        release.write(
            f"export_{export}", build_typed_table(export_records, export_types[export])
        )

    run_concurrently(
        pieces.sparkSession,
        lambda: release.quarantine("export_rejects", find_conversion_errors(files)),
        *(partial(write_export, export) for export in export_types),
    )
    return export_types


def build_typed_exports(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write the four full exports as typed snapshots and return them in long format.

    An untyped header rejects the entire file, and a failed cast rejects the entire record. Errors
    are quarantined in ``export_rejects``, or fail the job if ``strict`` is set.
    """
    bank = Biobank(spark, data_dir, store_dir)
    chunks = materialize(
        parse_files(bank.table("csv_files"), EXPORT_FILES), "file_name"
    )
    with bank.store.release(strict) as release:
        export_types = write_typed_exports(
            release, chunks, bank.table("export_dictionary")
        )
    return union_by_name(
        unpivot_typed_table(
            bank.store.read_version(f"export_{export}", release.version),
            export,
            field_types,
        )
        for export, field_types in export_types.items()
    )


def load_export_files(bank: Biobank) -> DataFrame:
    """Load the biobank's exports with `parse_export_files`, using its current data dictionaries."""
    chunks = parse_files(bank.table("csv_files"), EXPORT_FILES)
    return parse_export_files(chunks, load_types(bank.table("export_dictionary")))


def export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every header and cell in the full exports that violates its data dictionary."""
    return find_conversion_errors(load_export_files(Biobank(spark, data_dir))).drop(
        "headers", "fields"
    )
