"""Read corpus tables (``<data_dir>/<name>.parquet``) and pass their columns through operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``conversations`` or ``benchmark`` with all their columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with an empty string."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def pack_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``extra_cols`` without name collisions."""
    aliased_cols = (column.alias(name) for name, column in extra_cols.items())
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def unpack_row(packed: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing columns of the same name."""
    input_cols = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return packed.select(
        *(F.col("row")[name].alias(name) for name in input_cols), *result_cols
    )
