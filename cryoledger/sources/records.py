"""Common record format for CSV files and workbook sheets.

A record has two string arrays, ``headers`` and ``fields``, aligned by position. Since every
record includes the headers of its source file, one scan can read any mix of layouts, and columns
are matched by name rather than by position.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cryoledger.operators.projection import with_column_evaluated_once
from cryoledger.operators.validation import ValidationResult, first_unparseable_field


def field_under(header: str | Column) -> Column:
    """Return the value for the first matching header, or null if the header or value is missing."""
    return F.get("fields", F.array_position("headers", header).cast("int") - 1)


@dataclass(frozen=True)
class Field:
    """Mapping from a source header to an output column, with an optional parser."""

    name: str
    header: str
    parser: Callable[[Column], Column] | None = None
    # If true, an unparseable value becomes null and the record is not rejected.
    lenient: bool = False


def conform(records: DataFrame, layout: Sequence[Field]) -> ValidationResult:
    """Parse records into the columns of ``layout``, appended after the source metadata columns.

    Rejected records keep their raw values, and ``rejected_column`` names the offending header.
    """
    # Parsers reference their input many times, so look up each raw value once beforehand.
    raw_values = F.struct(
        *(field_under(f.header).alias(f.name) for f in layout if f.parser)
    )
    values, strict_fields = {}, {}
    for field in layout:
        raw_value = (
            F.col(f"texts.{field.name}") if field.parser else field_under(field.header)
        )
        values[field.name] = field.parser(raw_value) if field.parser else raw_value
        if field.parser and not field.lenient:
            strict_fields[field.header] = (raw_value, values[field.name])

    validated = with_column_evaluated_once(records, "texts", raw_values).withColumn(
        "rejected_column", first_unparseable_field(strict_fields)
    )
    accepted = validated.filter("rejected_column IS NULL").withColumns(values)
    rejected = validated.filter("rejected_column IS NOT NULL")
    return ValidationResult(
        accepted.drop("headers", "fields", "texts", "rejected_column"),
        rejected.drop("texts").withColumn("reason", F.lit("bad_value")),
    )


def collect_extra_fields(known_headers: Sequence[str]) -> Column:
    """Return a header-to-value map of the fields not listed in ``known_headers``."""
    extra_headers = F.array_except(
        F.array_compact("headers"), F.lit(list(known_headers))
    )
    return F.map_from_arrays(extra_headers, F.transform(extra_headers, field_under))
