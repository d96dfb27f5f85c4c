"""Jobs that validate operator commands and apply them to the measurement registry and exclusion list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyturn.model import ALL_PROBES, MEASUREMENT_KEY, RECORD_TYPES, TRUST_CHAIN
from keyturn.operators import commands, documents, exclusions, registry
from keyturn.scope import resolve_goals
from keyturn.workspace import Workspace


def validate_commands(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Validate all commands before execution, writing rejected ones to ``refused_commands`` with their verdict."""
    workspace = Workspace(spark, data_dir, work_dir)
    commands_df = workspace.commands()
    rejected_df = commands_df.filter(F.col("verdict") != "ok")
    workspace.publish(
        "refused_commands", rejected_df.drop("task", "analysis", "start_ts", "stop_ts")
    )
    return commands_df.select(
        "command_id", "zone_id", "verdict", "task", "start_ts", "stop_ts"
    )


def plan_measurements(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Expand start commands into the measurements to order from the platform, with their schedules."""
    return Workspace(spark, data_dir, work_dir).measurement_orders()


def order_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    zone_id: int | None = None,
    goal: str | None = None,
    record_type: str | None = None,
    start_date: str | None = None,
    stop_date: str | None = None,
    now: int | None = None,
    probes: int = 100,
    all_probes: bool = False,
    bill_to: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Write one JSON order per start command, containing its schedule, DNS queries and probe source.

    If ``zone_id`` and ``goal`` are given, a start command is first logged from the arguments and only its order is
    returned. ``probes`` is the number of probes to request, ``all_probes`` requests every available probe instead,
    and ``bill_to`` is the account to charge.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    command_filter = F.lit(True)
    command_args = {
        "goal": goal,
        "record_type": record_type,
        "start_date": start_date,
        "stop_date": stop_date,
    }
    if zone_id is not None or any(command_args.values()):
        command_filter = F.col("command_id") == workspace.log_command(
            zone_id, "start", now, **command_args
        )
    probe_sources_df = registry.get_oldest_measurements(workspace.measurements()).join(
        workspace.zones(), "zone_id", "right"
    )
    probe_count = ALL_PROBES if all_probes else probes
    orders_df = documents.build_order_documents(
        workspace.measurement_orders(), probe_sources_df, probe_count, bill_to
    )
    return workspace.publish_documents("orders", orders_df).filter(command_filter)


def start_measurements(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Register the measurements that the platform created for start commands, and return the updated registry.

    Candidates with a duplicate or already registered ID are written to ``rejected_offers``.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    existing_df = workspace.measurements()
    candidates_df = commands.build_registry_candidates(
        workspace.measurement_orders(), workspace.input("platform_replies")
    )
    validated_df = commands.validate_registry_candidates(candidates_df, existing_df)
    workspace.publish(
        "rejected_offers", validated_df.filter(F.col("rejection").isNotNull())
    )
    accepted_df = validated_df.filter(F.col("rejection").isNull()).select(
        commands.REGISTRY_COLUMNS
    )
    updated_df = existing_df.withColumn("added", F.lit(False)).unionByName(
        accepted_df.withColumn("added", F.lit(True))
    )
    return workspace.registry_table.replace(updated_df)


def stop_measurements(
    spark: SparkSession,
    data_dir: str,
    *,
    zone_id: int | None = None,
    goal: str | None = None,
    record_type: str | None = None,
    now: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Clear the running flag for each stop confirmed by the platform, and return the updated registry.

    ``stop_results`` records whether each command stopped all the measurements it selected. If ``zone_id`` and
    ``goal`` are given, a stop command is first logged from the arguments. Its measurements have the outcome
    ``failed`` until the platform's replies arrive and the job is rerun without those arguments.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    if zone_id is not None or goal or record_type:
        workspace.log_command(zone_id, "stop", now, goal=goal, record_type=record_type)
    existing_df = workspace.measurements()
    commands_df = workspace.commands()
    replies_df = workspace.input("platform_replies")
    workspace.publish(
        "stop_results", commands.stop_results(existing_df, commands_df, replies_df)
    )
    return workspace.registry_table.replace(
        commands.apply_stops(existing_df, commands_df, replies_df)
    )


def edit_exclusions(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Apply operator additions and removals to the vantage point exclusion list, and return the updated list."""
    workspace = Workspace(spark, data_dir, work_dir)
    merged_df = exclusions.apply_edits(
        workspace.exclusions(), workspace.input("exclusion_edits")
    )
    return workspace.exclusion_table.replace(merged_df)


def select_measurements(
    spark: SparkSession,
    data_dir: str,
    *,
    zone_id: int | None = None,
    goal: str | None = None,
    record_type: str | None = None,
    running_only: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """List the measurements matching these command options, with their polling intervals and bucket widths.

    Trust-chain measurements have no record type, so the ``record_type`` filter does not apply to them.
    """
    if record_type not in (None, *RECORD_TYPES):
        raise ValueError(
            f"the record type must be one of {RECORD_TYPES}, not {record_type!r}"
        )
    selected_df = Workspace(spark, data_dir, work_dir, zone_id).registry(
        *resolve_goals(goal)
    )
    if record_type is not None:
        selected_df = selected_df.filter(
            (F.col("query_type") == record_type)
            | (F.col("monitoring_goal") == TRUST_CHAIN)
        )
    return (selected_df.filter("running") if running_only else selected_df).select(
        *("zone_id", "zone_name", *MEASUREMENT_KEY, "registered_ts", "running"),
        registry.poll_interval().alias("poll_s"),
        F.col("width").alias("bucket_s"),
    )


def oldest_measurement(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Find each zone's earliest measurement, whose probes new measurements reuse to keep results comparable."""
    workspace = Workspace(spark, data_dir, work_dir)
    return registry.resolve_probe_sources(
        workspace.input("zones"), workspace.measurements(), workspace.store.all_rows()
    )


def nameserver_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the zones' manually entered address lists into an address-to-name-server lookup table."""
    return Workspace(spark, data_dir).address_book()
