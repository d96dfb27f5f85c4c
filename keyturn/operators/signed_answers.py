"""Filter and normalize the archive of signed DNS answers for analysis.

Signatures and DS records reference a key by algorithm and tag, stored in ``name`` as ``<algorithm>:<tag>``.
No cryptographic validation is done, because the archive contains neither digests nor signature bytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyturn.functions.binary import from_base64
from keyturn.functions.keys import dnskey_rdata, key_tag
from keyturn.joins import join_lookup
from keyturn.model import DELAY_GOALS
from keyturn.operators.observations import drop_excluded_vps
from keyturn.operators.registry import fill_zone_defaults
from keyturn.sources.schemas import INPUT_TABLE_SCHEMAS
from keyturn.sources.scratch import materialize

# Numeric codes of the record types queried in the archive. SOA serves as a proxy for a zone's data.
RR_TYPE_CODES = {"soa": 6, "ds": 43, "dnskey": 48}

_KEY_SET_COLUMNS = ["zone_id", "key_set"]


def _format_key_name(algorithm: Column, tag: Column) -> Column:
    return F.concat(algorithm.cast("string"), F.lit(":"), tag.cast("string"))


def _filter_complete_records(column: str) -> Column:
    """Drop array elements that have a null field. A null array becomes an empty array."""
    fields = INPUT_TABLE_SCHEMAS["signed_answers"][column].dataType.elementType.names
    return F.coalesce(
        F.filter(
            column, lambda record: reduce(and_, (record[f].isNotNull() for f in fields))
        ),
        F.array(),
    )


class SignedAnswers:
    """NOERROR answers for the delay goals, limited to known zones and to VPs that their zone does not exclude."""

    def __init__(
        self, archive_df: DataFrame, zones: DataFrame, exclusions: DataFrame
    ) -> None:
        self._answered = archive_df.filter(
            F.col("monitoring_goal").isin(*DELAY_GOALS)
        ).filter("return_code = 'NOERROR'")
        self._exclusions = exclusions
        self.settings = fill_zone_defaults(zones).select(
            "zone_id", "ttl_dnskey", "ttl_ds", "pub_interval"
        )

    def of_type(
        self, query_type: str, goals: Sequence[str], *extra_cols: Column
    ) -> DataFrame:
        """Return the answers for ``query_type``, with their ``ds_names`` and the ``signatures`` covering that type.

        Each signature is enriched with its key's ``name`` and a ``current`` flag, which is true if the answer's
        ``ts`` is within its validity period.
        """

        def enrich_signature(signature: Column) -> Column:
            named_signature = signature.withField(
                "name", _format_key_name(signature.algorithm, signature.key_tag)
            )
            return named_signature.withField(
                "current",
                F.col("ts").between(signature.inception, signature.expiration),
            )

        covering_signatures = F.filter(
            _filter_complete_records("rrsigs"),
            lambda signature: signature.type_covered == RR_TYPE_CODES[query_type],
        )
        answers_df = self._asking(query_type, goals).select(
            *(
                "zone_id",
                "monitoring_goal",
                "query_type",
                "target",
                "ts",
                "vp",
                *extra_cols,
            ),
            F.transform(covering_signatures, enrich_signature).alias("signatures"),
            F.transform(
                _filter_complete_records("ds_records"),
                lambda ds: _format_key_name(ds.algorithm, ds.key_tag),
            ).alias("ds_names"),
        )
        return drop_excluded_vps(
            join_lookup(answers_df, self.settings, ["zone_id"], ["ts", "vp"]),
            self._exclusions,
        )

    def key_sets(self, goals: Sequence[str]) -> DataFrame:
        """Return each zone's distinct, non-empty lists of valid DNSKEYs as ``keys``, with ``name`` and ``key_id``.

        There are few distinct lists, so key tags are computed here and answers carry a hash instead of the key bytes.
        Unlike the tag, ``key_id`` does not change when a key is revoked.
        """

        def enrich_key(key: Column) -> Column:
            key_base64 = F.regexp_replace(key.public_key, r"\s", "")
            tag = key_tag(
                dnskey_rdata(
                    key.flags, key.protocol, key.algorithm, from_base64(key_base64)
                )
            )
            normalized_key = key.withField("public_key", key_base64).withField(
                "key_id", F.xxhash64(key.algorithm, key_base64)
            )
            return normalized_key.withField(
                "name", _format_key_name(key.algorithm, tag)
            )

        key_lists_df = (
            self._asking("dnskey", goals)
            .select("zone_id", _filter_complete_records("dnskeys").alias("listed"))
            .distinct()
        )
        valid_keys = F.filter(
            F.transform("listed", enrich_key), lambda key: key["name"].isNotNull()
        )
        key_sets_df = materialize(
            key_lists_df.select(
                "zone_id",
                F.xxhash64("listed").alias("key_set"),
                valid_keys.alias("keys"),
            )
        )
        return key_sets_df.filter(F.size("keys") > 0)

    def with_keys(
        self, goals: Sequence[str], key_sets_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the DNSKEY answers that contain a valid key, joined with their ``keys (name, flags, key_id)``."""
        pruned_keys = F.transform(
            "keys", lambda key: key.dropFields("protocol", "algorithm", "public_key")
        )
        lookup_df = (
            self.key_sets(goals) if key_sets_df is None else key_sets_df
        ).withColumn("keys", pruned_keys)
        answers_df = self.of_type(
            "dnskey",
            goals,
            F.xxhash64(_filter_complete_records("dnskeys")).alias("key_set"),
        )
        return join_lookup(answers_df, lookup_df, _KEY_SET_COLUMNS, ["ts", "vp"])

    def _asking(self, query_type: str, goals: Sequence[str]) -> DataFrame:
        return self._answered.filter(
            (F.col("query_type") == query_type) & F.col("monitoring_goal").isin(*goals)
        )


def signers(condition: str = "true") -> Column:
    """Return the key names of an answer's signatures that match ``condition``, a SQL predicate on signature ``s``."""
    return F.expr(f"filter(signatures, s -> {condition}).name")


def collect_distinct_elements(array_col: Column) -> Column:
    """Aggregate the arrays in a group into a single deduplicated array."""
    return F.array_distinct(F.flatten(F.collect_set(array_col)))
