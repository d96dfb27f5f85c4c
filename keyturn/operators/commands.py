"""Validate operator commands and apply start and stop commands to the measurement registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyturn.functions.times import parse_minute
from keyturn.joins import join_lookup
from keyturn.model import (
    ANALYSIS_KEY,
    DELAY_GOALS,
    GOALS,
    GROUND_TRUTH,
    IP_FAMILIES,
    LOOK_BACK_S,
    PROPAGATION,
    PUBLICATION,
    RECORD_TYPES,
    SPREAD_MARGIN_S,
    START_LEAD_S,
    TEST_NAMES,
    TRUST_CHAIN,
)
from keyturn.operators.registry import (
    explode_nameserver_addresses,
    analysis_name,
    poll_interval,
    fill_zone_defaults,
)
from keyturn.sources.scratch import materialize

VERBS = ("start", "stop", "status")
REGISTRY_COLUMNS = [
    "msm_id",
    "zone_id",
    "monitoring_goal",
    "query_type",
    "target",
    "ts",
    "running",
]

_SCHEDULED_START = f"coalesce(start_ts, issued_ts + {START_LEAD_S})"

# The first failing check determines the verdict. IS NOT TRUE makes nulls fail the IN checks too.
_VERDICT = f"""
    CASE
        WHEN zone_name IS NULL THEN 'unknown_zone'
        WHEN (goal IN {(*GOALS, GROUND_TRUTH)}) IS NOT TRUE THEN 'bad_goal'
        WHEN goal IN {DELAY_GOALS} AND (record_type IN {RECORD_TYPES}) IS NOT TRUE THEN 'bad_record'
        WHEN goal != '{GROUND_TRUTH}' AND (verb IN {VERBS}) IS NOT TRUE THEN 'bad_verb'
        WHEN start_date IS NOT NULL AND start_ts IS NULL THEN 'bad_date'
        WHEN stop_date IS NOT NULL AND stop_ts IS NULL THEN 'bad_date'
        WHEN task = 'start' AND start_ts < issued_ts THEN 'past_start'
        WHEN task = 'start' AND stop_ts < {_SCHEDULED_START} THEN 'stop_before_start'
        ELSE 'ok'
    END
"""


def validate_commands(commands: DataFrame, zones: DataFrame) -> DataFrame:
    """Add each command's validation ``verdict`` and, if that is ``ok``, its ``task`` (the verb or ``groundtruth``).

    Also adds the parsed dates as ``start_ts`` and ``stop_ts``, and the ``analysis`` the command applies to.
    """
    derived_columns = {
        "start_ts": parse_minute("start_date"),
        "stop_ts": parse_minute("stop_date"),
        "task": F.expr(f"if(goal = '{GROUND_TRUTH}', goal, verb)"),
        "analysis": analysis_name(
            f"if(goal = '{GROUND_TRUTH}', '{TRUST_CHAIN}', goal)", "record_type"
        ),
    }
    return (
        commands.join(zones.select("zone_id", "zone_name"), "zone_id", "left")
        .withColumns(derived_columns)
        .withColumn("verdict", F.expr(_VERDICT))
        .withColumn("task", F.expr("if(verdict = 'ok', task, NULL)"))
        .drop("zone_name")
    )


def filter_by_task(validated: DataFrame, *tasks: str) -> DataFrame:
    """Return the valid commands whose task is in ``tasks``."""
    return validated.filter(F.col("task").isin(*tasks))


def build_report_requests(validated: DataFrame) -> DataFrame:
    """Return the status and ground-truth commands with their reporting range, ``from_ts`` to ``to_ts``.

    Without a start date, the range is the 140 minutes before the command was issued and the stop date is ignored.
    """
    issued_ts = F.col("issued_ts")
    return filter_by_task(validated, "status", GROUND_TRUTH).withColumns(
        {
            "from_ts": F.coalesce("start_ts", issued_ts - LOOK_BACK_S),
            "to_ts": F.coalesce(
                F.when(F.col("start_ts").isNotNull(), F.col("stop_ts")), issued_ts
            ),
        }
    )


def measurement_orders(
    validated: DataFrame, zones: DataFrame, nameservers: DataFrame
) -> DataFrame:
    """Expand each start command into measurement orders. Platform replies reference an order by its ``pos``."""
    start_commands = filter_by_task(validated, "start").withColumnRenamed(
        "goal", "monitoring_goal"
    )
    orders = _build_server_orders(start_commands, nameservers).unionByName(
        _build_resolver_orders(start_commands)
    )
    query_name = (
        F.when(F.col("query_type") == "valid", F.col("valid_name"))
        .when(F.col("query_type") == "bogus", F.col("bogus_name"))
        .otherwise(F.col("zone_name"))
    )
    interval = F.floor(poll_interval()).cast("int")
    return orders.join(fill_zone_defaults(zones), "zone_id").select(
        *(
            "command_id",
            "pos",
            "zone_id",
            "monitoring_goal",
            "query_type",
            "target",
            "af",
        ),
        query_name.alias("query_name"),
        interval.alias("interval_s"),
        (interval - SPREAD_MARGIN_S).alias("spread_s"),
        F.expr(_SCHEDULED_START).alias("start_ts"),
        "stop_ts",
    )


def _build_server_orders(
    start_commands: DataFrame, nameservers: DataFrame
) -> DataFrame:
    """Build one publication order per name server address: child servers for DNSKEY, parent servers for DS."""
    address_window = Window.partitionBy("zone_id", "relationship").orderBy(
        "af", "ns_id", "place"
    )
    servers = explode_nameserver_addresses(nameservers).select(
        "zone_id",
        F.when(F.col("relationship") == "child", "dnskey")
        .otherwise("ds")
        .alias("query_type"),
        (F.row_number().over(address_window) - 1).alias("pos"),
        F.col("address").alias("target"),
        "af",
    )
    pending = start_commands.filter(F.col("monitoring_goal") == PUBLICATION).withColumn(
        "query_type", F.col("record_type")
    )
    return join_lookup(pending, servers, ["zone_id", "query_type"], ["command_id"])


def _build_resolver_orders(start_commands: DataFrame) -> DataFrame:
    """Build resolver orders for both IP families, querying either the record type or each test name."""

    def build_queries(*query_types: Column) -> Column:
        pairs = (
            (query_type, F.lit(family))
            for query_type in query_types
            for family in IP_FAMILIES
        )
        return F.array(
            *(
                F.struct(qtype.alias("query_type"), target.alias("target"))
                for qtype, target in pairs
            )
        )

    goal = F.col("monitoring_goal")
    orders = F.when(goal == PROPAGATION, build_queries(F.col("record_type"))).when(
        goal == TRUST_CHAIN, build_queries(*map(F.lit, TEST_NAMES))
    )
    return start_commands.select(
        "*", F.posexplode(orders).alias("pos", "order")
    ).select(
        *start_commands.columns,
        "pos",
        "order.*",
        F.col("order.target").cast("int").alias("af"),
    )


def build_registry_candidates(orders: DataFrame, replies: DataFrame) -> DataFrame:
    """Build a registry row for each id the platform assigned to an order, with its ``command_id`` and ``pos``."""
    successful_replies = replies.filter(
        F.col("ok") & F.col("msm_id").isNotNull()
    ).distinct()
    candidates = successful_replies.join(
        orders, ["command_id", "pos"]
    ).withColumnRenamed("replied_ts", "ts")
    return candidates.withColumn("running", F.lit(True)).select(
        *REGISTRY_COLUMNS, "command_id", "pos"
    )


def validate_registry_candidates(
    candidates: DataFrame, measurements: DataFrame, precedence: str = "ts"
) -> DataFrame:
    """Add a ``rejection`` reason, which is null only for the first candidate of each unregistered id."""
    candidates = materialize(candidates)
    sort_key = F.struct(
        F.col(precedence).alias("precedence"), "ts", "command_id", "pos"
    )
    min_sort_keys = candidates.groupBy("msm_id").agg(
        F.min(sort_key).alias("first_claim")
    )
    registered_ids = measurements.select("msm_id", F.lit(True).alias("taken"))
    rejection = F.when(F.col("taken"), "already_registered").when(
        sort_key != F.col("first_claim"), "offered_twice"
    )
    return (
        candidates.join(min_sort_keys, "msm_id")
        .join(registered_ids, "msm_id", "left")
        .select(*candidates.columns, rejection.alias("rejection"))
    )


def with_analysis(measurements: DataFrame) -> DataFrame:
    """Add the ``analysis`` column used to match commands to measurements."""
    return measurements.withColumn("analysis", analysis_name())


def get_stop_confirmations(validated: DataFrame, replies: DataFrame) -> DataFrame:
    """Join each stop command to every ``msm_id`` the platform confirmed as stopped, even ones it did not select."""
    confirmed = replies.filter("ok").select("command_id", "msm_id").distinct()
    return filter_by_task(validated, "stop").join(confirmed, "command_id")


def apply_stops(
    measurements: DataFrame, validated: DataFrame, replies: DataFrame
) -> DataFrame:
    """Apply all stop commands to the registry and add an ``outcome``: ``stopped``, ``failed`` or ``untouched``."""
    requested = (
        filter_by_task(validated, "stop")
        .select(*ANALYSIS_KEY, F.lit(True).alias("asked"))
        .distinct()
    )
    confirmed = get_stop_confirmations(validated, replies).select(
        *ANALYSIS_KEY, "msm_id", F.lit(True).alias("done")
    )
    is_running = F.col("running")
    outcome = F.when(is_running & F.col("done"), "stopped").when(
        is_running & F.col("asked"), "failed"
    )
    return (
        with_analysis(measurements)
        .join(requested, ANALYSIS_KEY, "left")
        .join(confirmed.distinct(), [*ANALYSIS_KEY, "msm_id"], "left")
        .withColumns(
            {
                "outcome": outcome.otherwise("untouched"),
                "running": is_running & F.col("done").isNull(),
            }
        )
        .select(*REGISTRY_COLUMNS, "outcome")
    )


def stop_results(
    measurements: DataFrame, validated: DataFrame, replies: DataFrame
) -> DataFrame:
    """Count the running measurements each stop command ``selected`` and ``stopped``, and flag ``all_stopped``."""
    running = with_analysis(measurements.filter("running")).select(
        *ANALYSIS_KEY, "msm_id"
    )
    selected_counts = running.groupBy(ANALYSIS_KEY).agg(F.count("*").alias("selected"))
    stopped_counts = (
        get_stop_confirmations(validated, replies)
        .join(running, running.columns, "left_semi")
        .groupBy("command_id")
        .agg(F.count("*").alias("stopped"))
    )
    return (
        filter_by_task(validated, "stop")
        .join(selected_counts, ANALYSIS_KEY, "left")
        .join(stopped_counts, "command_id", "left")
        .select("command_id", "zone_id", "selected", "stopped")
        .fillna(0)
        .withColumn("all_stopped", F.col("selected") == F.col("stopped"))
    )
