"""Extract the registered domain and public suffix of host names, using rules in Public Suffix List syntax.

A ``rule`` is a suffix such as ``co.uk``, a wildcard such as ``*.ck``, or a wildcard exception such as ``!www.ck``.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyturn.joins import join_lookup

_IP_ADDRESS_PATTERN = r"^(\[.*\]|[0-9.]+)\z"

# Common second-level registry labels, and the country-code TLDs that use such labels.
_REGISTRY_LABELS = "ac co com edu go gob gov mil ne net or org".split()
_COUNTRY_TLDS = """
    ae ar at au bd bo br cn co cr cy do ec eg es gh gr gt hk id il in ir jo jp ke kr kw lb lk ma mx my ng np nz
    pe ph pk pl pt py qa rs sa sg th tr tw tz ua ug uk uy ve vn za zw
""".split()


def common_suffix_rules(spark: SparkSession) -> DataFrame:
    """Return rules for common second-level registries. Unlike the full list, these exclude hosting platforms."""
    rules = [f"{label}.{tld}" for tld in _COUNTRY_TLDS for label in _REGISTRY_LABELS]
    return spark.createDataFrame(pa.table({"rule": rules}))


def read_suffix_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read rules from a Public Suffix List file, taking the first token of each non-comment line."""
    first_tokens = spark.read.text(path).select(
        F.lower(F.regexp_extract("value", r"^\s*(\S*)", 1)).alias("rule")
    )
    return first_tokens.filter("rule != '' AND rule NOT LIKE '//%'")


def _last_labels(count: Column | int) -> Column:
    return F.call_function("substring_index", "name", F.lit("."), -F.lit(count))


def with_domains(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the public ``suffix`` and registered ``domain`` (the suffix plus one label) of each distinct host ``name``.

    Exception rules take precedence, then the longest matching rule, with the last label as the fallback. A name that
    is itself a suffix is its own domain. An IP address is also its own domain, with an empty suffix.
    """
    rule = F.col("rule")
    n_labels = F.size(F.split("rule", r"\."))
    parsed_rules = rules.select(
        F.regexp_replace(rule, r"^(!|\*\.)", "").alias("tail"),
        F.when(rule.startswith("!"), n_labels - 1).alias("excepted"),
        n_labels.alias("ruled"),
    )
    max_labels = parsed_rules.agg(F.max("ruled")).first()[0] or 1
    candidate_suffixes = hosts.withColumn(
        "tail",
        F.explode(
            F.array_distinct(F.array(*map(_last_labels, range(1, max_labels + 1))))
        ),
    )
    n_suffix_labels = F.coalesce(F.max("excepted"), F.max("ruled"), F.lit(1)).alias(
        "labels"
    )
    matched_df = (
        join_lookup(candidate_suffixes, parsed_rules, ["tail"], ["name"], "left")
        .groupBy(hosts.columns)
        .agg(n_suffix_labels)
    )
    is_ip_address = F.col("name").rlike(_IP_ADDRESS_PATTERN)
    return matched_df.select(
        *hosts.columns,
        F.when(is_ip_address, F.col("name"))
        .otherwise(_last_labels(F.col("labels") + 1))
        .alias("domain"),
        F.when(is_ip_address, "")
        .otherwise(_last_labels(F.col("labels")))
        .alias("suffix"),
    )
