"""Build plot-ready chart data: values, legend labels and chart names that need no further computation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyturn.functions.keys import key_role
from keyturn.functions.shares import percent
from keyturn.functions.times import format_minute
from keyturn.joins import join_lookup
from keyturn.model import REPORTED_STATES

# Format strings for legend labels and chart names.
SERVER_LABEL = "%s (%s): %s"
SERVER_CHART = "pubdelay_%s_%s_%s"
FAMILY_LABEL = "IPv%s: %s"
FAMILY_CHART = "propdelay_%s"
TRUST_CHART = "trustchain_%s"


def with_server_names(df: DataFrame, server_addresses: DataFrame) -> DataFrame:
    """Add each target's ``ns_name``, falling back to the address if it is no longer listed."""
    server_names = server_addresses.select(
        "zone_id", F.col("address").alias("target"), "ns_name"
    )
    joined = join_lookup(df, server_names, ["zone_id", "target"], ["bucket"], "left")
    return joined.select(*df.columns, F.coalesce("ns_name", "target").alias("ns_name"))


def _build_key_chart_points(shares: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return points only where a key was observed, so that its line has gaps elsewhere."""
    return (
        shares.filter(F.col("probes") > 0)
        .withColumn("role", key_role(F.col("key_class")))
        .select(
            *(
                "zone_id",
                "query_type",
                "bucket",
                "target",
                "role",
                "key_tag",
                "share_of_max",
            ),
            *extra_cols,
            format_minute(F.col("bucket")).alias("time_label"),
        )
    )


def publication_points(shares: DataFrame) -> DataFrame:
    """Build one chart per key role and server, from counts with ``share_of_max`` and ``ns_name``."""
    label = F.format_string(SERVER_LABEL, "ns_name", "target", "key_tag")
    chart = F.format_string(
        SERVER_CHART, "role", F.translate("ns_name", ".", "_"), "target"
    )
    return _build_key_chart_points(
        shares, "ns_name", label.alias("label"), chart.alias("chart")
    )


def propagation_points(shares: DataFrame) -> DataFrame:
    """Build one chart per key role with a line per IP family and key, from counts with ``share_of_max``."""
    label = F.format_string(FAMILY_LABEL, "target", "key_tag")
    return _build_key_chart_points(
        shares,
        label.alias("label"),
        F.format_string(FAMILY_CHART, "role").alias("chart"),
    )


def build_trust_chart_points(totals: DataFrame) -> DataFrame:
    """Build one chart per IP family with a line per state, from the output of ``compute_family_totals``."""
    return totals.select(
        *("zone_id", "bucket", "target"),
        *(percent(state, "total").alias(f"{state}_share") for state in REPORTED_STATES),
        F.format_string(TRUST_CHART, "target").alias("chart"),
        format_minute(F.col("bucket")).alias("time_label"),
    )
