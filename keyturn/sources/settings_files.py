"""Read zone settings from INI files, one per zone: ``<folder>/<zone id>/config.ini``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The INI section and option for each column of ``zones``, and the sections that list name servers as
# ``name = addresses``. All other settings, such as API keys, are discarded.
ZONE_OPTIONS = {
    "zone_name": ("ROLLOVER", "zone"),
    "ttl_dnskey": ("TTLS", "ttl_dnskey"),
    "ttl_ds": ("TTLS", "ttl_ds"),
    "pub_interval": ("MEASUREMENTS", "msm_frequency_publication_delay"),
    "valid_name": ("MEASUREMENTS", "trust_chain_valid"),
    "bogus_name": ("MEASUREMENTS", "trust_chain_bogus"),
}
SERVER_SECTIONS = {"child": "CHILDREN", "parent": "PARENTS"}

_COMMENT_PATTERN = r"(?m)^[ \t]*[#;].*"
_SECTION_PATTERN = r"(?ms)^\[.*?(?=^\[|\z)"
# An option's value includes any indented continuation lines.
_OPTION_PATTERN = r"(?ms)^[^\s\[].*?(?=^\S|\z)"


def zone_id_from_path() -> Column:
    """Extract ``zone_id`` from the parent directory name of each row's source file."""
    return (
        F.element_at(F.split("_metadata.file_path", "/"), -2)
        .cast("long")
        .alias("zone_id")
    )


def _read_options(spark: SparkSession, config_dir: str) -> DataFrame:
    """Parse each file into rows of ``section``, lowercase ``option`` and ``value`` (null if empty), in file order."""
    uncommented_text = F.regexp_replace("value", _COMMENT_PATTERN, "")
    return (
        spark.read.text(f"{config_dir}/*/config.ini", wholetext=True)
        .select(
            zone_id_from_path(),
            F.explode(
                F.regexp_extract_all(uncommented_text, F.lit(_SECTION_PATTERN), 0)
            ).alias("section"),
        )
        .withColumn(
            "entry",
            F.explode(F.regexp_extract_all("section", F.lit(_OPTION_PATTERN), 0)),
        )
        .select(
            "zone_id",
            F.regexp_extract("section", r"\[(.*)\]", 1).alias("section"),
            F.lower(F.regexp_extract("entry", r"(.*?)\s*([=:]|\z)", 1)).alias("option"),
            F.nullif(
                F.regexp_extract("entry", r"(?s)[=:]\s*(.*?)\s*\z", 1), F.lit("")
            ).alias("value"),
        )
    )


def read_zones(spark: SparkSession, config_dir: str) -> DataFrame:
    """Return ``zone_id`` and the ``ZONE_OPTIONS`` as strings for each file that sets a zone name."""
    setting_cols = (
        F.max(
            F.when(
                (F.col("section") == section) & (F.col("option") == option),
                F.col("value"),
            )
        ).alias(name)
        for name, (section, option) in ZONE_OPTIONS.items()
    )
    return (
        _read_options(spark, config_dir)
        .groupBy("zone_id")
        .agg(*setting_cols)
        .dropna(subset="zone_name")
    )


def read_nameservers(spark: SparkSession, config_dir: str) -> DataFrame:
    """Return the configured name servers. Each zone has one file, so its ``ns_id`` values follow declaration order."""
    relationship_cases = (
        F.when(F.col("section") == section, relationship)
        for relationship, section in SERVER_SECTIONS.items()
    )
    servers_df = (
        _read_options(spark, config_dir)
        .withColumn("relationship", F.coalesce(*relationship_cases))
        .dropna(subset="relationship")
    )
    renamed_df = servers_df.withColumnsRenamed(
        {"option": "ns_name", "value": "addresses"}
    )
    return renamed_df.withColumn("ns_id", F.monotonically_increasing_id())
