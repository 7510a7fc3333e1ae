"""Logistic regression on aggregated trial and success counts."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cryoledger.operators.projection import union_by_name
from cryoledger.workspace import materialize_with_metrics

# Feature hashing keeps the model size fixed regardless of category cardinality.
_NUM_HASHED_FEATURES = 2**14
_MIN_PROBABILITY = 1e-6


class RateModel:
    """A logistic regression model of success probability given ``features``.

    It is fitted on ``counts`` with the columns ``trials`` and ``successes``, so every iteration
    reads two weighted rows per group instead of the raw data. String features are categorical;
    null and unseen categories contribute nothing to the log odds. A normal prior with standard
    deviation ``prior_sd`` shrinks the coefficients of rare categories towards zero.
    """

    def __init__(
        self, counts: DataFrame, features: Sequence[str], prior_sd: float = 0.5
    ):
        # Add one success and one failure with null features to keep the fit finite for any input.
        pseudo_counts = counts.sparkSession.range(1, numPartitions=1).selectExpr(
            "2D AS trials", "1D AS successes"
        )
        outcomes, metrics = materialize_with_metrics(
            union_by_name([counts, pseudo_counts]).selectExpr(
                *features,
                "stack(2, 1D, successes, 0D, trials - successes) AS (label, weight)"
            ),
            F.sum("weight").alias("weight"),
        )
        self._hasher = FeatureHasher(
            inputCols=list(features),
            outputCol="_features",
            numFeatures=_NUM_HASHED_FEATURES,
        )
        self._model = LogisticRegression(
            featuresCol="_features",
            weightCol="weight",
            probabilityCol="_probabilities",
            rawPredictionCol="_log_odds",
            predictionCol="_prediction",
            regParam=1 / (prior_sd**2 * metrics["weight"]),
            standardization=False,
            tol=1e-4,
        ).fit(self._hasher.transform(outcomes))
        # The training summary references the session, which Spark 4.1 cannot serialize to executors
        # once it has been used with an Observation. Scoring does not need the summary.
        self._model._java_obj.setSummary(counts.sparkSession._jvm.scala.Option.empty())

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability as ``output_col``, clipped to be strictly between 0 and 1."""
        probability = F.get(vector_to_array(F.col("_probabilities")), 1)
        lower_bound = F.lit(_MIN_PROBABILITY)
        upper_bound = F.lit(1 - _MIN_PROBABILITY)
        clipped = F.greatest(lower_bound, F.least(upper_bound, probability))
        scored = self._model.transform(self._hasher.transform(df))
        return scored.select(*df.columns, clipped.alias(output_col))
