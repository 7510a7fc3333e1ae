"""Expressions that parse pasted names and normalize names and IDs for matching."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from cryoledger.functions import ColumnOrName


def split_lines(text: ColumnOrName) -> Column:
    """Split on line feeds, keeping blank lines and carriage returns."""
    return F.split(text, "\n", -1)


def split_name(line: ColumnOrName) -> tuple[Column, Column]:
    """Split a line on the first space into ``first_name`` and ``last_name``.

    The last name may contain several words, and is empty for a single-word line.
    """
    parts = F.split(line, " ", 2)
    first_name = F.coalesce(F.get(parts, 0), F.lit(""))
    last_name = F.coalesce(F.get(parts, 1), F.lit(""))
    return first_name.alias("first_name"), last_name.alias("last_name")


def normalize_full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Return the full name with ASCII letters lowercased and whitespace collapsed and trimmed."""
    full_name = F.concat(first_name, F.lit(" "), last_name)
    single_spaced = F.trim(F.regexp_replace(full_name, "[ \t\r\u00a0]+", " "))
    return F.translate(single_spaced, ascii_uppercase, ascii_lowercase)


def normalize_id(text: ColumnOrName) -> Column:
    """Trim surrounding spaces from an ID and uppercase its ASCII letters."""
    return F.translate(F.trim(text), ascii_lowercase, ascii_uppercase)
