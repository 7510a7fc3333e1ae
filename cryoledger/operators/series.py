"""Cumulative time series on a shared date spine."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cryoledger.workspace import materialize_with_metrics


def cumulative_counts(
    events: DataFrame, series_cols: Sequence[str], period_col: str, output_col: str
) -> DataFrame:
    """Compute each series' cumulative event count for every period present in ``events``.

    ``period_col`` is a date column. Events are pre-aggregated by series and period, so the date
    spine and each window hold at most one entry per calendar day, regardless of data size.
    The count is 0 before a series' first event.
    """
    counts, metrics = materialize_with_metrics(
        events.groupBy(*series_cols, period_col).agg(F.count("*").alias("_events")),
        F.to_json(F.sort_array(F.collect_set(F.unix_date(period_col)))).alias("days"),
    )
    date_spine = F.from_json(F.lit(metrics["days"]), "array<int>")
    date_positions = events.sparkSession.range(0, 1, 1, 1).select(
        F.posexplode(date_spine)
    )
    date_positions = date_positions.selectExpr(
        "pos + 1 AS _place", f"date_from_unix_date(col) AS {period_col}"
    )
    window = Window.partitionBy(*series_cols).orderBy(period_col)
    # Forward-fill each total until the series' next one. The first range also covers earlier dates.
    fill_ranges = counts.join(F.broadcast(date_positions), period_col).select(
        *series_cols,
        F.col(period_col).alias("_counted_on"),
        F.sum("_events").over(window).alias("_total"),
        F.when(F.row_number().over(window) == 1, 1)
        .otherwise(F.col("_place"))
        .alias("_start"),
        F.lead("_place").over(window).alias("_end"),
    )
    fill_length = F.coalesce(F.expr("_end - _start"), F.size(date_spine))
    filled = fill_ranges.withColumn(
        "_day", F.explode(F.slice(date_spine, "_start", fill_length))
    )
    return filled.withColumn(period_col, F.date_from_unix_date("_day")).select(
        *series_cols,
        period_col,
        F.expr(f"IF({period_col} < _counted_on, 0, _total)").alias(output_col),
    )
