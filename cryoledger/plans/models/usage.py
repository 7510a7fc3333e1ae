"""Aliquot usage prediction."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.functions.specimens import is_available, standardize_processing_type
from cryoledger.operators.regression import RateModel
from cryoledger.plans.bank import Biobank
from cryoledger.workspace import materialize

# Aliquots collected in March or September are held out of training as a test set.
HELD_OUT_MONTHS = (3, 9)


@dataclass(frozen=True)
class UsageAssumptions:
    """Assumptions for fitting the usage model. All aliquots are counted and scored regardless.

    Aliquots of the same type and month tend to be shipped together. Given a ``correlation``
    between their outcomes, ``n`` aliquots have an effective sample size of
    ``n / (1 + (n - 1) * correlation)``; 0 treats each as an independent trial. Ages are capped at
    ``oldest_years`` so that a mistyped century cannot distort the trend; None disables the cap.
    """

    correlation: float = 0.001
    oldest_years: float | None = 30


def score_usage(
    filled_slots: DataFrame,
    today: date,
    assumptions: UsageAssumptions = UsageAssumptions(),
) -> DataFrame:
    """Count total and used aliquots and predict usage per registry, type and collection month.

    The log odds of use are a sum of effects for the registry, the standard processing type and
    its raw spelling, plus a trend in aliquot age.
    """
    usage_counts = materialize(
        filled_slots.dropna(subset=["disease_db", "processing_type", "collection_date"])
        .groupBy(
            "disease_db",
            "processing_type",
            F.last_day("collection_date").alias("month_end"),
            F.month("collection_date").isin(*HELD_OUT_MONTHS).alias("held_out"),
        )
        .agg(
            F.count("*").alias("aliquots"),
            F.count_if(~is_available()).alias("used_count"),
        )
    )
    age_years = F.datediff(F.lit(today), "month_end") / 365.25
    with_features = usage_counts.withColumns(
        {
            "standard_type": standardize_processing_type("processing_type"),
            "years": F.greatest(
                F.lit(0), F.least(age_years, F.lit(assumptions.oldest_years))
            ),
        }
    )
    training_data = with_features.filter("NOT held_out").selectExpr(
        "*",
        f"aliquots / (1 + (aliquots - 1) * {assumptions.correlation}D) AS trials",
        "trials * (used_count / aliquots) AS successes",
    )
    model = RateModel(
        training_data, ["disease_db", "processing_type", "standard_type", "years"]
    )
    return model.score(with_features, "use_probability").select(
        *usage_counts.columns, "use_probability"
    )


def aliquot_use_model(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date | None = None,
    assumptions: UsageAssumptions = UsageAssumptions(),
) -> DataFrame:
    """Model aliquot usage by type and age, for planning collection and freezer capacity."""
    today = today or date.today()
    return score_usage(Biobank(spark, data_dir).filled_slots(), today, assumptions)
