"""Jobs that fit models to resolver behaviour."""

from __future__ import annotations

import logging
import uuid
from typing import Unpack

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyturn.model import PROPAGATION, TRUST_CHAIN
from keyturn.operators import adoption_curves, behaviour, failure_risk, fault_effects
from keyturn.workspace import WorkspaceOptions, Workspace

log = logging.getLogger(__name__)


def fault_attribution(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Decompose failure rates for the valid test name into per-zone and per-shared-resolver effects."""
    workspace = Workspace(spark, data_dir, **options)
    responses_df = workspace.each_once(
        workspace.observations(TRUST_CHAIN, query_type="valid")
    )
    return fault_effects.fit_effects(fault_effects.compute_failure_rates(responses_df))


def propagation_curve_fit(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Fit an adoption curve for each new key to forecast the waiting period of a rollover stage."""
    workspace = Workspace(spark, data_dir, **options)
    return adoption_curves.fit_adoption(
        workspace.sightings(PROPAGATION), workspace.published_keys()
    )


def vp_failure_model(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Predict from past behaviour which vantage points will be unreliable in each zone's latest buckets.

    Loads the model from ``model_dir`` if given; otherwise trains one on the earlier buckets and saves it under
    ``failure_models``. ``failure_model_quality`` records the model's path and ROC AUC, along with the AUC of
    a baseline that uses each VP's historical failure rate.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    examples_df = failure_risk.examples(workspace.trust_states())
    if model_dir is None:
        model_dir = workspace.path(f"failure_models/{uuid.uuid4().hex}")
        model = failure_risk.train_risk_model(examples_df.filter(~F.col("held_out")))
        model.save(model_dir)
    else:
        model = LogisticRegressionModel.load(model_dir)
    predictions_df = workspace.publish(
        "failure_risks",
        failure_risk.with_risk(examples_df.filter("held_out"), model).select(
            "zone_id", "bucket", "target", "vp", "unreliable", "risk", "past_rate"
        ),
    )
    auc_df = failure_risk.roc_area(predictions_df, ["risk", "past_rate"]).withColumn(
        "model_dir", F.lit(model_dir)
    )
    for row in workspace.publish("failure_model_quality", auc_df).take(2):
        log.info("area under the ROC curve of %s: %s", row.score, row.roc_area)
    return predictions_df.drop("past_rate")


def vp_behaviour_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 4,
    work_dir: str | None = None,
) -> DataFrame:
    """Cluster vantage points by trust state to separate stable, non-validating, failing and flapping ones.

    Cluster centroids and sizes are written to ``behaviour_centres``.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    clustered_df = behaviour.cluster_profiles(
        behaviour.build_vp_profiles(workspace.trust_states()), clusters
    )
    workspace.publish("behaviour_centres", behaviour.summarize_clusters(clustered_df))
    return clustered_df
