"""Audit jobs that account for data missing from the reports."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyturn.functions.addresses import vp_probe
from keyturn.operators import audits
from keyturn.operators.payloads import parse_payloads
from keyturn.operators.responses import count_response_outcomes, enrich_results
from keyturn.workspace import WorkspaceOptions, Workspace


def ingest_audit(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Count raw responses by ingest outcome: either used, or the reason they are dropped."""
    workspace = Workspace(spark, data_dir, work_dir)
    return count_response_outcomes(
        enrich_results(
            workspace.results_to_decode(), workspace.registry(), keep_unregistered=True
        )
    )


def store_audit(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Check ``measurement_data`` against the registry and the exclusions to find rows omitted from all analyses."""
    workspace = Workspace(spark, data_dir, work_dir)
    parsed = parse_payloads(workspace.input("measurement_data"))
    return audits.audit_stored_rows(
        parsed, workspace.registry(), workspace.exclusions()
    )


def registry_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    now: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Find registered measurements that waste credits or no longer feed their reports.

    A measurement marked as stopped is ``still_delivering`` or ``stopped``. A running one gets the first matching
    status: ``silent`` if it has no results for three polls; ``unlisted_server`` if its zone no longer lists the
    address it queries; ``duplicate`` if an older running measurement sends the same query; otherwise ``ok``.
    ``now`` is in epoch seconds and defaults to the latest result timestamp corroborated by other results.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    raw_results = workspace.input("raw_results").selectExpr(
        "msm_id", "string(prb_id)", "timestamp"
    )
    stored_results = workspace.store.all_rows().select(
        "msm_id", vp_probe(F.col("vp")).alias("probe"), "ts"
    )
    return audits.audit_measurements(
        workspace.registry(),
        stored_results.union(raw_results),
        workspace.address_book(),
        now,
    )


def measurement_coverage(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Find probes that miss polls or stop reporting, which reduces the sample size behind the reported shares."""
    workspace = Workspace(spark, data_dir, **options)
    return audits.compute_poll_coverage(workspace.raw_results(), workspace.registry())
