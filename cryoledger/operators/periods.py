"""Build validity periods from timestamped readings and merge date spans."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _filter_by_window(df: DataFrame, windowed_condition: Column) -> DataFrame:
    return df.withColumn("_keep", windowed_condition).filter("_keep").drop("_keep")


def _differs_from_previous(value_col: str, window: WindowSpec) -> Column:
    return ~F.equal_null(value_col, F.lag(value_col).over(window))


def build_validity_periods(
    readings: DataFrame, key_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Merge consecutive equal readings into ``(key_col, valid_from, valid_to, value_col)`` periods.

    ``readings`` has one row per key and timestamp. Each key's last period has a null ``valid_to``.

    Periods that begin and end on the same day are resolved in a per-day window. Only the first two
    periods and the last period of a day can be affected by other days, so a key's cross-day window
    holds at most three rows per calendar day, however many readings the key has.
    """
    daily_window = Window.partitionBy(key_col, "_day").orderBy("valid_from")
    cross_day_window = Window.partitionBy(key_col).orderBy("valid_from")
    columns = [key_col, "valid_from", "valid_to", value_col]

    dated_readings = readings.select(
        key_col,
        F.col(time_col).alias("valid_from"),
        value_col,
        F.to_date(time_col).alias("_day"),
    )
    daily_periods = _filter_by_window(
        dated_readings, _differs_from_previous(value_col, daily_window)
    ).withColumns(
        {
            "valid_to": F.lead("valid_from").over(daily_window),
            "_place": F.row_number().over(daily_window),
        }
    )
    is_boundary = F.expr("_place <= 2 OR valid_to IS NULL")
    starts_period = F.expr("_place > 1") | _differs_from_previous(
        value_col, cross_day_window
    )
    boundary_periods = _filter_by_window(
        daily_periods.filter(is_boundary), starts_period
    ).withColumn(
        "valid_to", F.coalesce("valid_to", F.lead("valid_from").over(cross_day_window))
    )
    return boundary_periods.select(columns).unionByName(
        daily_periods.filter(~is_boundary).select(columns)
    )


def merge_spans(
    spans: DataFrame, key_col: str, max_gap_days: int, *agg_exprs: Column
) -> DataFrame:
    """Merge each key's ``first_day``..``last_day`` spans that are at most ``max_gap_days`` apart.

    ``agg_exprs`` are aggregates over the merged spans. Pass at most a few spans per key and day.
    """
    window = Window.partitionBy(key_col).orderBy("first_day", "last_day")
    prev_max_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_span = F.coalesce(
        F.datediff("first_day", prev_max_end) > max_gap_days, F.lit(True)
    )
    return (
        spans.withColumn("_opens_on", F.when(starts_span, F.col("first_day")))
        .withColumn("_start", F.max("_opens_on").over(window))
        .groupBy(key_col, F.col("_start").alias("first_day"))
        .agg(F.max("last_day").alias("last_day"), *agg_exprs)
    )
