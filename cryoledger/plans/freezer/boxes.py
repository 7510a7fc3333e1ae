"""Box slot occupancy. A slot is occupied if an available tube is recorded at that position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.functions.specimens import is_available, parse_slot_number
from cryoledger.operators.joins import balanced_join
from cryoledger.operators.numbering import with_group_row_number
from cryoledger.operators.projection import with_column_evaluated_once
from cryoledger.plans.bank import Biobank
from cryoledger.protocol import SLOTS_PER_BOX
from cryoledger.workspace import materialize

_SLOTS_PER_WORD = 63


def build_slot_bitmaps(box_slots: DataFrame) -> DataFrame:
    """Return each box's ``taken_slots``, ``unplaced`` tube count and ``slot_map`` bit string.

    The map is built with bitwise OR, so the aggregation state per box has a fixed size regardless
    of row count.
    """
    is_present = F.isnotnull("pid") & is_available()
    slots = box_slots.select("box", "box_position", is_present.alias("present"))
    slots = with_column_evaluated_once(
        slots, "slot", F.when(F.col("present"), parse_slot_number())
    )
    word_exprs = [
        f"""rpad(reverse(bin(bit_or(
            IF(slot - {start} BETWEEN 0 AND {_SLOTS_PER_WORD - 1}, shiftleft(1L, slot - {start}), 0)
        ))), {_SLOTS_PER_WORD}, '0')"""
        for start in range(1, SLOTS_PER_BOX + 1, _SLOTS_PER_WORD)
    ]
    return (
        slots.groupBy("box")
        .agg(
            F.expr(f"left({' || '.join(word_exprs)}, {SLOTS_PER_BOX}) AS slot_map"),
            F.expr("count_if(present AND slot IS NULL) AS unplaced"),
        )
        .selectExpr("*", "length(replace(slot_map, '0')) AS taken_slots")
    )


def compute_occupancy(box_slots: DataFrame) -> DataFrame:
    """Compute each box's occupancy and longest run of free slots, taking the first run on ties."""
    return (
        build_slot_bitmaps(box_slots)
        .selectExpr("*", "array_max(split(slot_map, '1')) AS free_run")
        .selectExpr(
            "box",
            "taken_slots",
            f"{SLOTS_PER_BOX} - taken_slots AS free_slots",
            "unplaced",
            "length(free_run) AS longest_free_run",
            "IF(free_run = '', NULL, instr(slot_map, free_run)) AS run_start",
        )
    )


def find_slot_conflicts(available_aliquots: DataFrame) -> DataFrame:
    """Find slots assigned to more than one distinct (patient, specimen) pair.

    Nearly all slots appear only once, so a plain count filters them out before deduplication.
    """
    slot_keys = ["box", "slot"]
    assignments = (
        with_column_evaluated_once(available_aliquots, "slot", parse_slot_number())
        .filter("slot IS NOT NULL")
        .select(*slot_keys, "pid", "specimen_id")
    )
    duplicate_slots = materialize(
        assignments.groupBy(slot_keys).count().filter("count > 1").select(slot_keys)
    )
    return (
        balanced_join(assignments, duplicate_slots, slot_keys, few_on_right=True)
        .distinct()
        .groupBy(slot_keys)
        .agg(F.count("*").alias("claims"), F.count_distinct("pid").alias("patients"))
        .filter("claims > 1")
    )


def compute_consolidation_moves(box_slots: DataFrame) -> DataFrame:
    """Compute moves out of the emptiest boxes that pack all tubes into as few boxes as possible.

    With boxes sorted by descending occupancy, the n-th tube from the end moves to the n-th free
    slot from the start. Both offsets are derived from a box's rank among boxes of equal occupancy
    and from the occupancy histogram, which has at most 81 rows.
    """
    boxes = materialize(
        build_slot_bitmaps(box_slots).drop("unplaced").filter("taken_slots > 0")
    )
    histogram = dict(boxes.groupBy("taken_slots").count().collect())
    box_offsets, tube_offsets = [], []
    for occupancy in range(SLOTS_PER_BOX + 1):
        higher_bins = {
            occupied: count
            for occupied, count in histogram.items()
            if occupied > occupancy
        }
        box_offsets.append(sum(higher_bins.values()))
        tube_offsets.append(
            sum(occupied * count for occupied, count in higher_bins.items())
        )
    total_tubes = tube_offsets[0]

    ranked_boxes = with_group_row_number(
        boxes, ["taken_slots"], ["box"], "place"
    ).selectExpr(
        "box",
        "slot_map",
        f"array{tuple(box_offsets)}[taken_slots] + place - 1 AS boxes_ahead",
        f"array{tuple(tube_offsets)}[taken_slots] + (place - 1) * taken_slots AS tubes_ahead",
        f"boxes_ahead * {SLOTS_PER_BOX} < {total_tubes} AS stays",
        f"boxes_ahead * {SLOTS_PER_BOX} - tubes_ahead AS gaps_ahead",
        f"{total_tubes} - tubes_ahead - taken_slots AS tubes_behind",
    )
    source_slots = _enumerate_slots(
        ranked_boxes.filter("NOT stays"), "1", "tubes_behind", "from"
    )
    target_slots = _enumerate_slots(
        ranked_boxes.filter("stays"), "0", "gaps_ahead", "to"
    )
    return source_slots.join(target_slots, "move_no").drop("move_no")


def _enumerate_slots(
    boxes: DataFrame, bit: str, offset_col: str, prefix: str
) -> DataFrame:
    slots_expr = f"filter(sequence(1, {SLOTS_PER_BOX}), slot -> substr(slot_map, slot, 1) = '{bit}')"
    return boxes.selectExpr(
        "*", f"posexplode({slots_expr}) AS (position, slot)"
    ).selectExpr(
        f"{offset_col} + position AS move_no",
        f"box AS {prefix}_box",
        f"slot AS {prefix}_slot",
    )


def box_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each freezer box's occupancy and the position of its longest run of free slots."""
    return compute_occupancy(Biobank(spark, data_dir).table("box_slots"))


def slot_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slots that the freezer sheets assign to more than one specimen."""
    return find_slot_conflicts(Biobank(spark, data_dir).available_aliquots())


def box_consolidation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the moves that empty as many boxes as possible by filling the fullest ones."""
    return compute_consolidation_moves(Biobank(spark, data_dir).table("box_slots"))
