"""Jobs that report whether resolvers see a zone as secure, insecure or bogus, and which resolvers to exclude."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyturn.model import TRUST_CHAIN
from keyturn.operators import charts, documents, exclusions, trust
from keyturn.operators.observations import get_bucketed_observations
from keyturn.workspace import WorkspaceOptions, Workspace

# Sort order of report files, chosen to speed up single-zone reads.
TRUST_SORT_COLUMNS = ["zone_id", "bucket"]


def _load_family_totals(workspace: Workspace) -> DataFrame:
    return trust.compute_family_totals(
        trust.compute_vp_states(workspace.bucketed(TRUST_CHAIN))
    )


def _load_distinct_responses(workspace: Workspace) -> DataFrame:
    """Load deduplicated responses. Duplicates affect response counts, but not trust states."""
    return workspace.each_once(
        workspace.bucketed(TRUST_CHAIN), "query_type", "target", "bucket"
    )


def rcode_counts(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Count each vantage point's trust-chain responses per bucket, by test name and return code."""
    responses_df = _load_distinct_responses(Workspace(spark, data_dir, **options))
    grouped_by_rcode = responses_df.groupBy(
        "zone_id", *trust.VP_BUCKET_KEY, "query_type", "return_code"
    )
    return grouped_by_rcode.agg(F.count("*").alias("responses"))


def vp_trust_states(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Return each vantage point's trust state per bucket, with the underlying response counts."""
    return trust.compute_vp_states(
        _load_distinct_responses(Workspace(spark, data_dir, **options))
    )


def trust_chain(
    spark: SparkSession,
    data_dir: str,
    *,
    zone_id: int | None = None,
    start_ts: int | None = None,
    stop_ts: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Report the share of resolvers that see each zone as secure, insecure or bogus, per time bucket and IP family."""
    workspace = Workspace(spark, data_dir, work_dir, zone_id, start_ts, stop_ts)
    return workspace.publish_report(
        "trust_chain",
        trust.build_trust_report(_load_family_totals(workspace)),
        TRUST_SORT_COLUMNS,
    )


def trust_series(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Write trust-state chart data, partitioned by chart (one per IP family) and sorted by zone."""
    workspace = Workspace(spark, data_dir, **options)
    return workspace.publish_report(
        "trust_series",
        charts.build_trust_chart_points(_load_family_totals(workspace)),
        TRUST_SORT_COLUMNS,
        "chart",
    )


def trust_json(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Write the trust-chain report as JSON Lines, with one nested document per bucket."""
    workspace = Workspace(spark, data_dir, **options)
    report_df = trust.build_trust_report(_load_family_totals(workspace))
    return workspace.publish_documents(
        "trust_json", documents.build_trust_documents(report_df, trust.ZONE_REPORT_KEY)
    )


def trust_sufficiency(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Tell which zones have too little trust-chain data for a meaningful report."""
    workspace = Workspace(spark, data_dir, **options)
    return trust.check_data_sufficiency(
        workspace.bucketed(TRUST_CHAIN), workspace.zones()
    )


def ground_truth(
    spark: SparkSession,
    data_dir: str,
    *,
    zone_id: int | None = None,
    start_ts: int | None = None,
    stop_ts: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Exclude vantage points that already fail or respond inconsistently, and return all exclusions.

    Only run this over a period when the zone is known to be healthy, and align the range to bucket
    boundaries: a partial bucket containing only one test name makes a VP look inconsistent.
    """
    workspace = Workspace(spark, data_dir, work_dir, zone_id, start_ts, stop_ts)
    existing_df = exclusions.entries(workspace.exclusions())
    states_df = trust.compute_vp_states(workspace.bucketed(TRUST_CHAIN))
    added_df = workspace.exclude(exclusions.find_unreliable_vps(states_df))
    return existing_df.withColumn("added", F.lit(False)).union(
        added_df.withColumn("added", F.lit(True))
    )


def exclusion_review(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Re-evaluate excluded vantage points against their stored results to find those that can be reinstated."""
    workspace = Workspace(spark, data_dir, work_dir)
    exclusions_df = workspace.exclusions()
    stored_df = workspace.store.typed_rows(workspace.scope(TRUST_CHAIN))
    all_observations_df = get_bucketed_observations(
        stored_df, workspace.registry(TRUST_CHAIN), exclusions=exclusions_df.limit(0)
    )
    return exclusions.reassess_exclusions(
        exclusions_df, trust.compute_vp_states(all_observations_df)
    )
