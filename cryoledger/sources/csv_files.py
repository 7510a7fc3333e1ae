"""Parse whole CSV files using each file's own header.

Spark's CSV source applies one schema by position to all files in a scan, which silently
swaps values when sites order their columns differently. These functions instead take a DataFrame
with a ``file_text`` column and parse it with built-in expressions. All other input columns are
passed through to every record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cryoledger.operators.projection import with_column_evaluated_once
from cryoledger.operators.sizing import shuffle_partitions, source_bytes

# Strings that sites use to represent null.
MISSING_VALUES = ("", "NA", "N/A", "NULL", "NaN", "nan", "#N/A")

LARGE_FILE_BYTES = 16 * 2**20
RECORDS_PER_PIECE = 20_000

# Approximate maximum compression ratio of CSV text stored in Parquet.
_COMPRESSION_RATIO = 8

# All quantifiers are possessive, so matching never backtracks and needs no stack for long fields.
_QUOTED_PART = r'(?:"(?:[^"]++|"")*+")?+'
_FIELD_IN_FILE = _QUOTED_PART + r"(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?:\A\uFEFF)?+({_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+)(?:\r?\n|\z)"
_FIRST_RECORD = rf"\A\uFEFF?+(?:\r?\n)*+{_RECORD}"
_FIELD_AND_COMMA = rf"({_QUOTED_PART}[^,]*+),"


def _unquote(field: Column) -> Column:
    quote = F.lit('"')
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), quote
    )
    return F.when(
        F.startswith(field, quote) & F.endswith(field, quote), unquoted
    ).otherwise(field)


def _split_fields(record: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA)
    )
    has_quotes = F.contains(record, F.lit('"'))
    return F.when(has_quotes, F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _null_if_missing(field: Column) -> Column:
    exceeds_null_marker_length = F.octet_length(field) > max(map(len, MISSING_VALUES))
    return F.when(exceeds_null_marker_length | ~field.isin(*MISSING_VALUES), field)


def _with_headers(files: DataFrame, first_record: Column) -> DataFrame:
    with_names = files.withColumn("written", _split_fields(first_record)).selectExpr(
        "*", "transform(written, (h, i) -> IF(h = '', 'Unnamed: ' || i, h)) AS named"
    )
    headers = F.expr(
        "transform(named, (h, i) -> IF(array_position(named, h) = i + 1, h, NULL))"
    )
    return with_column_evaluated_once(with_names, "headers", headers).drop(
        "written", "named"
    )


def read_headers(files: DataFrame) -> DataFrame:
    """Replace ``file_text`` with the file's ``headers``, without parsing the remaining records.

    Empty headers are named ``Unnamed: <position>``. Duplicates of an earlier header become null
    to preserve column positions. ``headers`` itself is null for a file with no records.
    """
    first_record = F.regexp_extract("file_text", _FIRST_RECORD, 1)
    header_rows = with_column_evaluated_once(files, "first", first_record).drop(
        "file_text"
    )
    return _with_headers(header_rows, F.expr("nullif(first, '')")).drop("first")


def _split_into_chunks(files: DataFrame) -> DataFrame:
    lines = F.array_remove(F.regexp_extract_all("file_text", F.lit(_RECORD)), "")
    with_lines = files.withColumn("lines", lines).drop("file_text")
    offsets_sql = f"sequence(0, greatest(size(lines) - 2, 0), {RECORDS_PER_PIECE})"
    return _with_headers(with_lines, F.get("lines", 0)).selectExpr(
        "* EXCEPT (lines)",
        f"""inline(transform({offsets_sql}, start -> struct(
            slice(lines, start + 2, {RECORDS_PER_PIECE}) AS records, start AS records_before
        )))""",
    )


def read_chunks(files: DataFrame) -> DataFrame:
    """Parse each file into one or more rows of ``headers``, ``records_before`` and ``records``.

    A record is an array of fields. Chunks of large files are repartitioned so that field parsing
    and conversion run across multiple tasks; smaller files are not shuffled. Materialize the
    result if it is used more than once.
    """
    if source_bytes(files) * _COMPRESSION_RATIO <= LARGE_FILE_BYTES:
        chunks = _split_into_chunks(files)
    else:
        is_large = F.octet_length("file_text") > LARGE_FILE_BYTES
        small, large = (
            _split_into_chunks(files.filter(predicate))
            for predicate in (~is_large, is_large)
        )
        chunks = small.unionByName(
            large.repartition(shuffle_partitions(files.sparkSession))
        )
    fields = F.transform(
        "records", lambda line: F.transform(_split_fields(line), _null_if_missing)
    )
    return chunks.withColumn("records", fields)


def explode_records(chunks: DataFrame) -> DataFrame:
    """Explode the output of `read_chunks` into records with a 1-based ``record_no``."""
    passthrough_columns = [
        name for name in chunks.columns if name not in ("records", "records_before")
    ]
    # With an inner explode, Spark would infer a filter that parses every file a second time.
    exploded = chunks.selectExpr("*", "posexplode_outer(records) AS (position, fields)")
    return exploded.filter("position IS NOT NULL").selectExpr(
        *passthrough_columns, "records_before + position + 1L AS record_no", "fields"
    )


def read_records(files: DataFrame) -> DataFrame:
    """Return one row per data record, with ``headers``, ``record_no`` and ``fields``."""
    return explode_records(read_chunks(files))
