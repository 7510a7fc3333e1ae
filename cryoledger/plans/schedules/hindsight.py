"""Compare draw volumes known as of each visit with actuals that include late-arriving records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cryoledger.operators.joins import balanced_join
from cryoledger.operators.projection import union_by_name
from cryoledger.plans.bank import Biobank
from cryoledger.plans.schedules.prep import get_scheduled_visits
from cryoledger.protocol import DONATION_WINDOW_DAYS
from cryoledger.workspace import materialize


def compute_volumes_as_of_visits(visits: DataFrame, draws: DataFrame) -> DataFrame:
    """Return the latest prior draw and eight-week volumes per distinct ``(pid, clinic_date)``.

    Joining visits to draws would be quadratic for a frequent donor. Instead, each draw emits a
    positive delta when it enters the rolling window and a negative delta when it expires. A
    running sum of each patient's deltas, one row per day, gives the volume on any clinic date.
    """
    draw_intervals = draws.filter("pid IS NOT NULL").selectExpr(
        "pid",
        "collection_date",
        # Use integer microlitres so the deltas cancel exactly when a draw leaves the window.
        "bigint(rint(volume_drawn * 1000)) AS ul",
        "int(volume_drawn IS NOT NULL) AS measured",
        "date_add(date(collection_date), 1) AS counts_from",
        f"date_add(date(collection_date), {DONATION_WINDOW_DAYS + 1}) AS expires",
        "date_add(date(entered_at), 1) AS entered_by",
    )
    deltas = draw_intervals.selectExpr(
        "pid",
        """stack(3,
            counts_from, collection_date, ul, measured, NULL, NULL,
            least(greatest(coalesce(entered_by, expires), counts_from), expires),
                NULL, NULL, NULL, ul, measured,
            expires, NULL, -ul, -measured, -ul, -measured
        ) AS (clinic_date, collected, actual_ul, actual_draws, known_ul, known_draws)""",
    )
    metrics = ("actual_ul", "actual_draws", "known_ul", "known_draws")
    daily_deltas = (
        union_by_name(
            [deltas, visits.selectExpr("pid", "clinic_date", "true AS is_visit")]
        )
        .groupBy("pid", "clinic_date")
        .agg(
            F.max("is_visit").alias("is_visit"),
            F.max("collected").alias("collected"),
            *(F.sum(metric).alias(metric) for metric in metrics),
        )
    )
    window = Window.partitionBy("pid").orderBy("clinic_date")
    running_totals = {metric: F.sum(metric).over(window) for metric in metrics}
    return (
        daily_deltas.withColumns(
            {**running_totals, "collected": F.max("collected").over(window)}
        )
        .filter("is_visit")
        .selectExpr(
            "pid",
            "clinic_date",
            "collected AS last_collection_date",
            "IF(actual_draws > 0, actual_ul / 1000, NULL) AS actual_volume",
            "IF(known_draws > 0, known_ul / 1000, NULL) AS known_volume",
        )
    )


def schedule_volume_on_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheduled patient's known and actual eight-week volume as of the visit date.

    Draws with a null ``entered_at`` are excluded from the known volume.
    """
    bank = Biobank(spark, data_dir)
    visits = materialize(
        get_scheduled_visits(bank.table("schedules"), bank.consent_entries())
    )
    volumes = compute_volumes_as_of_visits(visits, bank.draws())
    joined = balanced_join(visits, volumes, ["pid", "clinic_date"], few_on_right=True)
    return joined.select("schedule_id", *volumes.columns)
