"""Enrolment forecasting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cryoledger.plans.bank import Biobank
from cryoledger.plans.curation.rules import build_tracking_table
from cryoledger.plans.reports.accruals import select_accruals


def forecast_accruals(
    tracking: DataFrame, today: date, horizon_months: int = 6
) -> DataFrame:
    """Forecast monthly accruals per cancer type by least squares, from the current month onwards.

    The linear trend is fitted on the complete months since the type's first accrual. Months with
    no accruals count as 0 and add nothing to the sums, so the fit needs only one aggregation and
    no date spine.
    """
    current_month = F.lit(today.replace(day=1))
    # The last complete month has offset -1.
    month_offset = F.months_between(F.trunc("month_end", "month"), current_month).cast(
        "int"
    )
    trends = (
        select_accruals(tracking)
        .select("cancer_type", month_offset.alias("x"))
        .filter("cancer_type IS NOT NULL AND x < 0")
        .groupBy("cancer_type")
        .agg(
            F.expr("double(-min(x)) AS n"),
            F.count("*").alias("total"),
            F.sum("x").alias("sum_xy"),
        )
        .selectExpr(
            "*",
            "-(n + 1) / 2 AS mean_x",
            "coalesce(try_divide(sum_xy - mean_x * total, n * (n * n - 1) / 12), 0) AS slope",
        )
    )
    running_total = F.sum("expected_accruals").over(
        Window.partitionBy("cancer_type").orderBy("x")
    )
    return (
        trends.withColumn("x", F.explode(F.lit(list(range(horizon_months)))))
        .withColumn(
            "expected_accruals", F.expr("greatest(total / n + slope * (x - mean_x), 0)")
        )
        .select(
            "cancer_type",
            F.last_day(F.add_months(current_month, "x")).alias("month_end"),
            "expected_accruals",
            (F.col("total") + running_total).alias("expected_cumulative"),
        )
    )


def accrual_forecast(
    spark: SparkSession, data_dir: str, *, today: date | None = None
) -> DataFrame:
    """Forecast each cancer type's enrolment over the next six months from its monthly trend."""
    today = today or date.today()
    bank = Biobank(spark, data_dir)
    return forecast_accruals(
        build_tracking_table(bank.consent_entries(), bank.id_key()), today
    )
