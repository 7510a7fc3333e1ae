"""Strict parsers for manually entered text.

Each parser returns null for invalid input and never raises, regardless of the session's ANSI mode
or time zone. Leading and trailing spaces are ignored; other whitespace is not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cryoledger.functions import ColumnOrName

_WHOLE_NUMBER = r"\A *[+-]?\d{1,18}(?:\.0+)? *\z"
_DECIMAL_NUMBER = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_TRUE = r"(?i)\A *(?:1|true) *\z"
_FALSE = r"(?i)\A *(?:0|false) *\z"
_ISO_DATE = r"\A *(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)? *\z"
_US_DATE = r"\A *\d\d?/\d\d?/(?:(?!0000)\d{4}(?: \d\d?:\d\d)?|\d\d) *\z"
_TIME_OF_DAY = r"\A(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def _matches(text: ColumnOrName, pattern: str) -> Column:
    return F.regexp_like(text, F.lit(pattern))


def whole_number(text: ColumnOrName) -> Column:
    """Parse ``7``, ``07`` or ``7.0`` as a bigint. Spreadsheets often append ``.0`` to IDs."""
    digits = F.substring_index(F.trim(text), ".", 1)
    return F.when(_matches(text, _WHOLE_NUMBER), digits).try_cast("bigint")


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a decimal with optional sign and exponent as a double. ``NaN`` yields null."""
    return F.when(_matches(text, _DECIMAL_NUMBER), F.trim(text)).try_cast("double")


def boolean(text: ColumnOrName) -> Column:
    """Parse ``1``, ``0``, ``true`` or ``false`` (case-insensitive) as a boolean."""
    return F.when(_matches(text, _TRUE), True).when(_matches(text, _FALSE), False)


def timestamp(text: ColumnOrName) -> Column:
    """Parse any of the five date formats used by the sites as a ``timestamp_ntz``.

    The formats are ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss``, ``M/d/yyyy``, ``M/d/yyyy H:mm`` and
    ``M/d/yy`` (20yy). Values are rearranged into ISO order and cast once, because trying each
    format in turn would incur an exception for every failed attempt.
    """
    trimmed = F.trim(text)
    year_and_time = F.substring_index(trimmed, "/", -1)
    reordered = F.concat(
        F.lpad(F.substring(year_and_time, 1, 4), 4, "20"),
        F.lit("-"),
        F.replace(F.substring_index(trimmed, "/", 2), F.lit("/"), F.lit("-")),
        F.substr(year_and_time, F.lit(5)),
    )
    iso_text = F.when(_matches(text, _ISO_DATE), trimmed).when(
        _matches(text, _US_DATE), reordered
    )
    return iso_text.try_cast("timestamp_ntz")


def seconds_of_day(text: ColumnOrName) -> Column:
    """Parse strict ``HH:mm:ss``, with no surrounding spaces, as seconds since midnight."""
    hours, minutes, seconds = (
        F.substring(text, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return F.when(_matches(text, _TIME_OF_DAY), hours * 3600 + minutes * 60 + seconds)


# Parser for each Spark type that an input cell can be declared as.
PARSERS = {
    "bigint": whole_number,
    "double": decimal_number,
    "boolean": boolean,
    "timestamp_ntz": timestamp,
}
