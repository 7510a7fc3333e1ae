"""Edit distance bounded at two edits, computed in time linear in the string length."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_EDITS = 2

# Spark's levenshtein is quadratic in the string length, so only use it up to this length.
LONG_TEXT_THRESHOLD = 200


def common_prefix_length_sql(left: str, right: str) -> str:
    """Return SQL for the length of the common prefix of two string expressions."""
    char_matches = f"zip_with(split({left}, ''), split({right}, ''), (x, y) -> x <=> y)"
    return f"int(coalesce(nullif(array_position({char_matches}, false), 0) - 1, length({left})))"


def bounded_edit_distance(left: str, right: str) -> Column:
    """Return the edit distance between two string expressions, or -1 if it exceeds two.

    Long strings have their common prefix and suffix stripped first. If the remainders are still
    long, they need one edit at each end, so everything in between must match.
    """
    edit_offsets = [(1, 1), (1, 0), (0, 1)]
    middles_match = " OR ".join(
        f"substr(rest.x, {1 + x0}, length(rest.x) - {x0 + x1})"
        f" = substr(rest.y, {1 + y0}, length(rest.y) - {y0 + y1})"
        for (x0, y0), (x1, y1) in product(edit_offsets, repeat=2)
    )
    # Each pass strips the common prefix and reverses both strings, which preserves the distance.
    strip_and_reverse = f"""pair -> transform(array({common_prefix_length_sql("pair.x", "pair.y")}), shared -> struct(
        reverse(substr(pair.x, shared + 1)) AS x, reverse(substr(pair.y, shared + 1)) AS y))[0]"""
    remainders = f"transform(transform(array(struct({left} AS x, {right} AS y)), {strip_and_reverse}), {strip_and_reverse})"
    return F.expr(
        f"""IF(length({left}) <= {LONG_TEXT_THRESHOLD}, levenshtein({left}, {right}, {MAX_EDITS}),
            transform({remainders}, rest -> CASE
                WHEN length(rest.x) <= {LONG_TEXT_THRESHOLD} THEN levenshtein(rest.x, rest.y, {MAX_EDITS})
                WHEN {middles_match} THEN 2
                ELSE -1 END)[0])"""
    )
