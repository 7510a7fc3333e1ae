"""Helpers for splitting input into valid and quarantined rows."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ValidationResult(NamedTuple):
    """Accepted and rejected rows. Rejected rows keep their raw values and have a ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


class RejectedInputError(ValueError):
    """Raised in strict mode for input that would otherwise be quarantined."""


def first_unparseable_field(fields: Mapping[str, tuple[Column, Column]]) -> Column:
    """Return the name of the first field that failed to parse, or null if none did.

    ``fields`` maps each name to its ``(raw, parsed)`` columns. A null raw value is not a failure.
    """
    return F.coalesce(
        *[
            F.when(F.isnotnull(raw) & F.isnull(parsed), name)
            for name, (raw, parsed) in fields.items()
        ]
    )
