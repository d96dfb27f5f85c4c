"""Predict from a vantage point's history whether it will be unreliable in its next bucket."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyturn.joins import join_lookup
from keyturn.operators.trust import is_unreliable
from keyturn.operators.trust_history import RESOLVER_KEY
from keyturn.sources.scratch import materialize

FEATURES = ["past_rate", "recent_rate", "last_failed", "ever_failed", "was_absent"]
RECENT_BUCKETS = 3
REGULARIZATION_STRENGTH = 0.01
# Risk scores are rounded to this many decimals, which also bounds the size of the histogram used for ROC AUC.
RISK_DECIMALS = 6


def examples(states: DataFrame) -> DataFrame:
    """Build one example per state row: the ``unreliable`` label, ``FEATURES`` from the VP's history, and ``held_out``.

    The last third of each zone's buckets is held out, so the model is evaluated on data later than its training set.
    """
    vp_window = Window.partitionBy(RESOLVER_KEY).orderBy("bucket")
    past, recent = (
        vp_window.rowsBetween(start, -1)
        for start in (Window.unboundedPreceding, -RECENT_BUCKETS)
    )
    failed = F.col("unreliable").cast("double")
    feature_columns = {
        "past_rate": F.avg(failed).over(past),
        "recent_rate": F.avg(failed).over(recent),
        "last_failed": F.lag(failed).over(vp_window),
        "ever_failed": F.max(failed).over(past),
        "was_absent": (
            F.col("bucket") - F.lag("bucket").over(vp_window) > F.col("width")
        ).cast("double"),
    }
    features_df = materialize(
        states.select(
            *RESOLVER_KEY, "bucket", "width", is_unreliable().alias("unreliable")
        )
        .withColumns(feature_columns)
        .fillna(0.5, FEATURES)
    )
    by_zone = Window.partitionBy("zone_id")
    held_out = (
        F.row_number().over(by_zone.orderBy("bucket")).cast("long") * 3
        > F.count("*").over(by_zone) * 2
    )
    buckets = (
        features_df.select("zone_id", "bucket")
        .distinct()
        .withColumn("held_out", held_out)
    )
    return join_lookup(features_df, buckets, ["zone_id", "bucket"], ["vp"])


def _feature_vector() -> Column:
    return array_to_vector(F.array(*FEATURES)).alias("features")


def train_risk_model(training: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression with non-negative coefficients, so a worse history never lowers the risk.

    Identical examples are first aggregated into weighted rows. One neutral example per label acts as a prior,
    so a model can be fitted even when the training data contains no failures.
    """
    prior = training.sparkSession.range(2, numPartitions=1).select(
        *(F.lit(0.5) for _ in FEATURES), F.col("id") > 0
    )
    weighted = materialize(
        training.select(*FEATURES, "unreliable")
        .union(prior)
        .groupBy(*FEATURES, "unreliable")
        .count()
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=REGULARIZATION_STRENGTH,
        tol=1e-4,
        lowerBoundsOnCoefficients=Matrices.dense(
            1, len(FEATURES), [0.0] * len(FEATURES)
        ),
    )
    return estimator.fit(
        weighted.select(
            _feature_vector(),
            F.col("unreliable").cast("double").alias("label"),
            "count",
        )
    )


def with_risk(df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add ``risk``, the predicted probability of being unreliable, to the output of ``examples``."""
    risk = vector_to_array(F.col("probability"))[1]
    return model.transform(df.select("*", _feature_vector())).select(
        *df.columns, risk.alias("risk")
    )


def roc_area(scored: DataFrame, score_columns: list[str]) -> DataFrame:
    """Compute ROC AUC per score column: the probability that it ranks an unreliable row above a reliable one."""
    rounded = scored.withColumns(
        {name: F.round(name, RISK_DECIMALS) for name in score_columns}
    )
    neg, pos = F.col("reliable"), F.col("unreliable")
    negatives_below = (
        F.sum(neg).over(Window.partitionBy("score").orderBy("value")) - neg / 2
    )
    return (
        rounded.unpivot("unreliable", score_columns, "score", "value")
        .groupBy("score", "value")
        .agg(F.count_if(~pos).alias("reliable"), F.count_if(pos).alias("unreliable"))
        .withColumn("good_below", negatives_below)
        .groupBy("score")
        .agg(
            F.try_divide(
                F.sum(pos * F.col("good_below")), F.sum(pos).cast("double") * F.sum(neg)
            ).alias("roc_area"),
            F.sum(neg).alias("reliable_rows"),
            F.sum(pos).alias("unreliable_rows"),
        )
    )
