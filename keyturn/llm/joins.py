"""Joins where both sides grow with the corpus. They use sort-merge, which can spill, and never broadcast a side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyturn.llm.texts import unique_column_name

# Only the most frequent keys are salted. A key outside this limit has less than 1 / _MAX_HOT_KEYS of all rows.
_MAX_HOT_KEYS = 4096
_ROWS_PER_SALT = 256
_MAX_SALTS = 4096


def salted_join_totals(
    facts: DataFrame, totals: DataFrame, key: str, spread_by: str = "doc_id"
) -> DataFrame:
    """Join ``facts`` back to their materialized aggregate ``totals``, whose ``n_rows`` is the row count per key.

    To handle skew, rows with a hot key are salted by the hash of ``spread_by``, and that key's total is replicated
    once per salt. The number of salts scales with the key's row count. Other totals are not replicated.
    """
    n_salts = (
        F.least(F.ceil(F.col("n_rows") / _ROWS_PER_SALT), F.lit(_MAX_SALTS))
        .cast("int")
        .alias("salts")
    )
    hot_totals = (
        totals.filter(F.col("n_rows") > _ROWS_PER_SALT)
        .orderBy(F.desc("n_rows"), key)
        .limit(_MAX_HOT_KEYS)
    )
    hot_keys = F.broadcast(hot_totals.select(key, n_salts))
    salt_count = F.coalesce("salts", F.lit(1))
    salted_facts = facts.join(hot_keys, key, "left").withColumn(
        "salt", F.pmod(F.hash(spread_by), salt_count)
    )
    salted_totals = totals.join(hot_keys, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return (
        salted_facts.drop("salts")
        .join(salted_totals.drop("salts").hint("merge"), [key, "salt"])
        .drop("salt")
    )


def join_decisions(docs: DataFrame, decisions: DataFrame) -> tuple[DataFrame, str]:
    """Left-join ``decisions`` onto ``docs``, returning the result and the name of the added column.

    ``decisions`` must have a unique ``doc_id`` and exactly one other column. The added column is null for documents
    without a decision. This is the only step that shuffles full texts.
    """
    join_key = unique_column_name(docs, "decided_id")
    decision_col = unique_column_name(docs, "decision")
    (source_col,) = set(decisions.columns) - {"doc_id"}
    renamed = decisions.select(
        F.col("doc_id").alias(join_key), F.col(source_col).alias(decision_col)
    )
    return (
        docs.join(
            renamed.hint("merge"), F.col("doc_id") == F.col(join_key), "left"
        ).drop(join_key),
        decision_col,
    )
