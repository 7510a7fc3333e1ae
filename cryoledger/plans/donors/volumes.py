"""Per-patient blood draw volumes and counts by processing type."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cryoledger.plans.bank import Biobank
from cryoledger.protocol import DONATION_WINDOW_DAYS, PROCESSING_TYPES


def summarize_draws(draws: DataFrame, today: date) -> DataFrame:
    """Return each patient's latest draw date, eight-week volume and lifetime draw counts by type.

    The window has no upper bound, so future-dated draws are included. Zero counts are returned as
    null, which leaves the cell blank on the printed schedule.
    """
    is_recent = F.to_date("collection_date") >= today - timedelta(DONATION_WINDOW_DAYS)
    count_columns = [*PROCESSING_TYPES, "other_types"]
    return (
        draws.filter("pid IS NOT NULL")
        .groupBy("pid")
        .agg(
            F.max("collection_date").alias("last_collection_date"),
            F.sum(F.when(is_recent, F.col("volume_drawn"))).alias("volume_drawn_8wk"),
            F.count("*").alias("draws"),
            *(
                F.expr(f"count_if(proc_type = '{proc_type}') AS {column}")
                for column, proc_type in PROCESSING_TYPES.items()
            ),
        )
        .withColumn("other_types", F.expr(" - ".join(["draws", *PROCESSING_TYPES])))
        .selectExpr(
            "pid",
            "last_collection_date",
            "volume_drawn_8wk",
            *(f"nullif({column}, 0) AS {column}" for column in count_columns),
        )
    )


def rolling_volumes(draws: DataFrame) -> DataFrame:
    """Compute daily and rolling eight-week volumes for each patient and draw date.

    Draws are pre-aggregated by day, so a patient's window has at most one row per calendar day.
    """
    rolling_window = (
        Window.partitionBy("pid")
        .orderBy(F.unix_date("collection_day"))
        .rangeBetween(-DONATION_WINDOW_DAYS, Window.currentRow)
    )
    return (
        draws.filter("pid IS NOT NULL")
        .groupBy("pid", F.to_date("collection_date").alias("collection_day"))
        .agg(F.sum("volume_drawn").alias("day_volume"), F.count("*").alias("day_draws"))
        .select(
            "pid",
            "collection_day",
            "day_volume",
            F.sum("day_volume").over(rolling_window).alias("volume_8wk"),
            F.sum("day_draws").over(rolling_window).alias("draws_8wk"),
        )
    )


def patient_draw_summary(
    spark: SparkSession, data_dir: str, *, today: date | None = None
) -> DataFrame:
    """Cross-tabulate each patient's draws by type, with latest draw date and eight-week volume."""
    today = today or date.today()
    return summarize_draws(Biobank(spark, data_dir).draws(), today)


def rolling_eight_week_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each patient's rolling eight-week donation volume as of each draw date."""
    return rolling_volumes(Biobank(spark, data_dir).draws())
