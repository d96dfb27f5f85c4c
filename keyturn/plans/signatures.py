"""Jobs that analyse ``signed_answers``, an archive of months of daily DNS answers and their signatures."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from keyturn.operators import delegations, signatures, trust_anchors, zone_copies
from keyturn.workspace import WorkspaceOptions, Workspace


def signature_coverage(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Report, per day, which keys sign each zone's DNSKEY set and how close their signatures are to expiry.

    ``signer`` is ``<algorithm>:<key tag>``, or ``none`` for unsigned answers. Of the day's ``responders``, ``vps``
    counts those that received the signer's signature, and ``covered`` those that received a current signature along
    with the key. A margin is the time from an answer to the signer's latest expiration in it, negative once expired.
    """
    return signatures.compute_daily_coverage(
        Workspace(spark, data_dir, **options).signed_answers()
    )


def signature_rollover(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Track each key's signatures over zone data, and flag keys that were used or removed too early for caches.

    An answer is ``exposed`` if a key set containing none of its signers was served between one DNSKEY TTL before
    the answer and the answer's own TTL after it. A key is ``used_early`` if such a set appeared before the key was
    first served, and ``dropped_early`` if one appeared after it was last served.
    """
    return signatures.compute_signer_lifetimes(
        Workspace(spark, data_dir, **options).signed_answers()
    )


def signing_outages(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Find periods in which a name server's signatures broke the chain of trust from DS to DNSKEY to zone data.

    A DNSKEY set must be signed by one of its own keys that the parent's latest DS records reference, and zone data by
    a key in that server's latest DNSKEY set. ``cause`` is ``unsigned``, ``no_anchor`` (signed only by other keys),
    ``expired`` or ``premature``. Answers with no preceding DS or key set are not evaluated.
    """
    return signatures.find_signing_outages(
        Workspace(spark, data_dir, **options).signed_answers()
    )


def trust_anchor_timers(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Check each key-signing key's RFC 5011 hold-down timers, and whether it had a trusted successor at revocation.

    A key is trusted if it appears in the zone's first answer, or once it has been served continuously for 30 days
    or its TTL, whichever is longer. An unrevoked trusted key is ``valid``, or ``missing`` if no longer served. An
    untrusted key is ``pending``, or ``abandoned`` if no longer served. A revoked key is reported as ``no_successor``,
    ``removed_early`` (removed within 30 days) or otherwise ``revoked``.
    """
    return trust_anchors.evaluate_trust_anchors(
        Workspace(spark, data_dir, **options).signed_answers()
    )


def ds_rollover_timing(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Check that each new DS and its key-signing key overlapped with the old ones long enough for caches to expire.

    The old key must keep signing for one DS TTL after the parent publishes the new DS, and the old DS must remain for
    one DNSKEY TTL after the new key starts signing. Polling gives only lower and upper bounds for each overlap. The
    ``verdict`` is ``too_short`` if an upper bound is below the required TTL, ``unfinished`` if an upper bound is
    unknown, ``enough`` if both lower bounds meet their required TTLs, and ``unproven`` otherwise.
    """
    return delegations.evaluate_ds_rollovers(
        Workspace(spark, data_dir, **options).signed_answers()
    )


def stale_zone_copies(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Find periods in which a name server kept serving a stale copy of a zone that had been re-signed.

    An answer's lag is the time since any server first served signatures with a later expiration. The answer is stale
    if its lag exceeds one polling interval. ``min_margin_s`` is the minimum time to expiry of the stale signatures.
    """
    return zone_copies.find_stale_periods(
        Workspace(spark, data_dir, **options).signed_answers()
    )
