"""Expressions that normalize and validate columns from draw exports and freezer sheets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cryoledger.functions import ColumnOrName
from cryoledger.functions.codes import replace_synonyms
from cryoledger.functions.parsing import whole_number
from cryoledger.protocol import UNAVAILABLE_MARKER, SLOTS_PER_BOX, TYPE_SYNONYMS


def standardize_processing_type(processing_type: ColumnOrName) -> Column:
    """Return the canonical spelling of a processing type. Unknown types are left unchanged."""
    return replace_synonyms(processing_type, TYPE_SYNONYMS)


def is_available(note_col: str = "availability_note") -> Column:
    """Return whether a tube is still in the freezer. Never null; the marker is case-sensitive."""
    return F.isnull(note_col) | ~F.contains(note_col, F.lit(UNAVAILABLE_MARKER))


def valid_volume_or_null(volume_col: str = "volume_ml") -> Column:
    """Return the volume if positive and finite, else null. Spark orders NaN above infinity."""
    volume_ml = F.col(volume_col)
    return F.when((volume_ml > 0) & (volume_ml < float("inf")), volume_ml)


def parse_slot_number(position_col: str = "box_position") -> Column:
    """Parse a box position as a slot number, returning null if it is invalid or out of range."""
    slot = whole_number(position_col)
    return F.when(slot.between(1, SLOTS_PER_BOX), slot).cast("int")
