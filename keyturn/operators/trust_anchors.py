"""Track key-signing keys (KSKs) as a resolver with automated trust anchor updates would (RFC 5011)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyturn.model import HOLD_DOWN_S, KSK_FLAGS, PUBLICATION, REVOKED_KSK_FLAGS
from keyturn.operators.running import accumulate
from keyturn.operators.signed_answers import (
    SignedAnswers,
    collect_distinct_elements,
    signers,
)
from keyturn.sources.scratch import materialize

_KEY_COLUMNS = ["zone_id", "key_id"]


def _filter_keys_by_flags(flags: int) -> Column:
    return F.filter("keys", lambda key: key.flags == flags)


def _build_ksk_snapshots(answers: DataFrame) -> DataFrame:
    """Collect KSK ids per zone and timestamp.

    ``standing`` holds the unrevoked keys, ``revoked`` those with the REVOKE flag, and ``retired`` the revoked
    keys that also have a current signature, which confirms the revocation.
    """
    revoked_keys = _filter_keys_by_flags(REVOKED_KSK_FLAGS)
    return (
        answers.groupBy("zone_id", "ttl_dnskey", "ts")
        .agg(
            collect_distinct_elements(F.col("keys")).alias("keys"),
            collect_distinct_elements(signers("s.current")).alias("current"),
        )
        .select(
            *(
                "zone_id",
                "ts",
                F.greatest("ttl_dnskey", F.lit(HOLD_DOWN_S)).alias("hold_down"),
            ),
            _filter_keys_by_flags(KSK_FLAGS).key_id.alias("standing"),
            revoked_keys.key_id.alias("revoked"),
            F.filter(
                revoked_keys, lambda key: F.array_contains("current", key["name"])
            ).key_id.alias("retired"),
        )
    )


def _compute_key_timers(snapshots: DataFrame) -> DataFrame:
    """Compute when each key was first seen, last seen, first trusted and revoked.

    ``beside`` lists the unrevoked KSKs published at the time of the revocation.
    """
    ts, key_id = F.col("ts"), F.col("key_id")
    # Shift each snapshot forward one second so the running max gives every row its previous snapshot.
    shifted_snapshots = snapshots.select(
        "zone_id", (ts + 1).alias("ts"), F.struct("ts", "standing").alias("before")
    )
    is_unrevoked = F.array_contains("standing", key_id)
    is_retired = F.array_contains("retired", key_id)
    is_trusted = is_unrevoked & (
        F.col("before").isNull() | F.expr("ts - since >= hold_down")
    )
    first_revocation = F.min(F.when(is_retired, F.struct("ts", "standing")))
    return (
        snapshots.unionByName(shifted_snapshots, allowMissingColumns=True)
        .transform(accumulate, "before", F.max, ["zone_id"], ts)
        .withColumn("key_id", F.explode(F.array_union("standing", "revoked")))
        .withColumn(
            "since",
            F.when(is_unrevoked & ~F.array_contains("before.standing", key_id), ts),
        )
        .transform(accumulate, "since", F.max, _KEY_COLUMNS, ts)
        .groupBy(_KEY_COLUMNS)
        .agg(
            F.min(ts).alias("first_ts"),
            F.max(ts).alias("last_ts"),
            F.min(F.when(is_trusted, ts)).alias("trusted_ts"),
            first_revocation["ts"].alias("revoked_ts"),
            first_revocation["standing"].alias("beside"),
        )
    )


def evaluate_trust_anchors(signed_answers: SignedAnswers) -> DataFrame:
    """Return each KSK published by the name servers, with its lifecycle timestamps and a ``verdict``."""
    key_sets = signed_answers.key_sets([PUBLICATION])
    snapshots = materialize(
        _build_ksk_snapshots(signed_answers.with_keys([PUBLICATION], key_sets))
    )
    timers = materialize(_compute_key_timers(snapshots))
    successor_status = (
        timers.select(
            *_KEY_COLUMNS,
            F.col("revoked_ts").alias("at"),
            F.explode("beside").alias("other"),
        )
        .join(timers.withColumnRenamed("key_id", "other"), ["zone_id", "other"])
        .groupBy(_KEY_COLUMNS)
        .agg(
            F.expr(
                "bool_or(trusted_ts <= at AND (revoked_ts IS NULL OR revoked_ts > at)) AS succeeded"
            )
        )
    )
    public_keys = (
        key_sets.select("zone_id", F.inline("keys"))
        .select(*_KEY_COLUMNS, "algorithm", "public_key")
        .distinct()
    )
    is_removed = F.col("last_ts") < F.col("watched_until")
    revoked_verdict = (
        F.when(~F.col("succeeded").eqNullSafe(True), "no_successor")
        .when(
            is_removed & (F.col("last_ts") - F.col("revoked_ts") < HOLD_DOWN_S),
            "removed_early",
        )
        .otherwise("revoked")
    )
    verdict = (
        F.when(F.col("revoked_ts").isNotNull(), revoked_verdict)
        .when(
            F.col("trusted_ts").isNotNull(),
            F.when(is_removed, "missing").otherwise("valid"),
        )
        .otherwise(F.when(is_removed, "abandoned").otherwise("pending"))
    )
    return (
        timers.join(successor_status, _KEY_COLUMNS, "left")
        .join(public_keys, _KEY_COLUMNS)
        .join(
            snapshots.groupBy("zone_id").agg(F.max("ts").alias("watched_until")),
            "zone_id",
        )
        .withColumn("verdict", verdict)
        .select(
            "zone_id",
            "algorithm",
            "public_key",
            "first_ts",
            "last_ts",
            "trusted_ts",
            "revoked_ts",
            "verdict",
        )
    )
