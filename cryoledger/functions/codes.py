"""Codebook and synonym lookups that use map literals to avoid joins and shuffles."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cryoledger.functions import ColumnOrName

_SPARK_TYPES = {str: "string", int: "int", float: "double"}


def collection_literal(value: Mapping | Sequence, spark_type: str) -> Column:
    """Build a map or array literal, sent to the JVM in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(value)), spark_type)


def map_lookup(key: ColumnOrName, mapping: Mapping[str, str | int | float]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    python_types = {type(value) for value in mapping.values()}
    value_type = _SPARK_TYPES[
        float if float in python_types else next(iter(python_types), str)
    ]
    return F.try_element_at(
        collection_literal(dict(mapping), f"map<string, {value_type}>"), key
    )


def replace_synonyms(text: ColumnOrName, synonyms: Mapping[str, str]) -> Column:
    """Replace exact matches with their canonical form and leave other values unchanged."""
    return F.coalesce(map_lookup(text, synonyms), text)


def decode(code: Column, code_book: Mapping[int, str]) -> Column:
    """Map a numeric code to its label. Unknown codes are preserved as integer strings."""
    labels = {str(number): label for number, label in code_book.items()}
    return replace_synonyms(code.cast("string"), labels)
