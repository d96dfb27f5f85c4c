"""Extract DNS responses from raw results and decode them into observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyturn.functions.addresses import vp_id
from keyturn.functions.binary import from_base64, to_base64
from keyturn.functions.dns_messages import (
    DNSKEY,
    DS,
    parse_message,
    parse_return_code,
    record_body,
    return_code_name,
)
from keyturn.functions.times import start_of_day
from keyturn.joins import join_lookup
from keyturn.model import DELAY_GOALS, TRUST_CHAIN
from keyturn.sources.schemas import OBSERVATION_SCHEMA, REJECTED_RESPONSE_SCHEMA

RESPONSE_KEY = ["msm_id", "prb_id", "ts", "dst_addr"]
_RESPONSE_FIELDS = ["dst_addr", "error", "result"]

# Faults that need investigation. A response without a message is a routine timeout, so it is not listed.
REJECT_REASONS = ("unregistered", "malformed", "no_address")


def enrich_results(
    results: DataFrame, registry: DataFrame, keep_unregistered: bool = False
) -> DataFrame:
    """Join the registry columns to raw results. With ``keep_unregistered``, unmatched results are kept with nulls."""
    how = "left" if keep_unregistered else "inner"
    return join_lookup(results, registry, ["msm_id"], ["timestamp", "prb_id"], how)


def _response_array() -> Column:
    """Normalize responses to an array. Resolver queries use ``resultset``; direct server queries report one inline."""
    return F.coalesce("resultset", F.array(F.struct(*_RESPONSE_FIELDS)))


def with_response_counts(results: DataFrame) -> DataFrame:
    """Return each result with its counts of ``responses`` and of the ``messages`` they contain."""
    return results.select(
        *(
            "msm_id",
            "prb_id",
            F.col("timestamp").alias("ts"),
            F.col("stored_timestamp").alias("stored_ts"),
        ),
        F.array_size(F.array_compact(_response_array())).alias("responses"),
        F.array_size(F.array_compact(_response_array()["result"]["abuf"])).alias(
            "messages"
        ),
    )


def deduplicate_results(results: DataFrame) -> DataFrame:
    """Deduplicate redelivered results, keeping the earliest ``stored_timestamp``."""
    grouped = results.groupBy(results.drop("stored_timestamp").columns)
    return grouped.agg(F.min("stored_timestamp").alias("stored_timestamp"))


def compute_daily_result_stats(results: DataFrame) -> DataFrame:
    """Compute result, response and message counts and total message length per measurement and UTC day."""
    messages = F.array_compact(_response_array()["result"]["abuf"])
    return results.groupBy(
        "msm_id", start_of_day(F.col("timestamp")).alias("day_ts")
    ).agg(
        F.count("*").alias("results"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.max("stored_timestamp").alias("last_stored_ts"),
        F.sum(F.array_size(F.array_compact(_response_array()))).alias("responses"),
        F.sum(F.array_size(messages)).alias("messages"),
        F.sum(F.length(F.array_join(messages, ""))).alias("abuf_chars"),
    )


def explode_responses(results: DataFrame) -> DataFrame:
    """Explode results to one row per response, with ``ts``, ``pos``, ``dst_addr``, ``vp``, ``error``, ``rt`` and ``abuf``."""
    return (
        results.select("*", F.posexplode(_response_array()).alias("pos", "response"))
        .drop(*_RESPONSE_FIELDS, "resultset")
        .withColumnRenamed("timestamp", "ts")
        .filter(F.col("response").isNotNull())
        .select(
            "*",
            "response.dst_addr",
            "response.error",
            "response.result.rt",
            "response.result.abuf",
        )
        .withColumn("vp", vp_id(F.col("prb_id"), F.col("dst_addr")))
        .drop("response")
    )


def extract_response_field(results: DataFrame, field_path: str) -> DataFrame:
    """Extract a single field, such as ``result.rt``, returning one row per response in which it is not null.

    Unlike ``explode_responses``, this lets column pruning skip the messages, which are most of the table's bytes.
    """
    field_name = field_path.rpartition(".")[2]
    values = F.coalesce(f"resultset.{field_path}", F.array(field_path))
    return results.select(
        "msm_id", "prb_id", "timestamp", F.explode(values).alias(field_name)
    ).filter(F.isnotnull(field_name))


def with_decoded_messages(responses: DataFrame) -> DataFrame:
    """Add the decoded ``message``, which is null where ``abuf`` is missing or malformed."""
    return responses.withColumn("message", parse_message(from_base64(F.col("abuf"))))


def prefilter_by_rr_type(responses: DataFrame, rr_type: int) -> DataFrame:
    """Keep responses whose message contains the two-byte ``rr_type`` code anywhere, to avoid decoding the rest."""
    return responses.filter(
        F.contains(F.try_to_binary("abuf", F.lit("base64")), F.lit(rr_type.to_bytes(2)))
    )


def extract_message_headers(responses: DataFrame) -> DataFrame:
    """Return one row per response with a message, with a ``well_formed`` flag and, if true, the header fields."""
    return with_decoded_messages(responses.filter(F.col("abuf").isNotNull())).select(
        *RESPONSE_KEY,
        F.col("message").isNotNull().alias("well_formed"),
        return_code_name(F.col("message.rcode")).alias("return_code"),
        "message.truncated",
        F.array_size("message.answers").alias("answers"),
        "message.size_bytes",
    )


def extract_answer_records(responses: DataFrame) -> DataFrame:
    """Explode well-formed messages to one row per answer, replacing ``pos`` with the answer's index in the message.

    DNSKEY records get a base64 ``public_key`` and DS records get a lowercase hex ``digest``.
    """
    body = record_body(F.unbase64("abuf"), F.col("answer"))
    return (
        with_decoded_messages(responses.filter(F.col("abuf").isNotNull()).drop("pos"))
        .select("*", F.posexplode("message.answers").alias("pos", "answer"))
        .select(
            "*",
            "answer.*",
            F.when(F.col("answer.rr_type") == DNSKEY, to_base64(body)).alias(
                "public_key"
            ),
            F.when(F.col("answer.rr_type") == DS, F.lower(F.hex(body))).alias("digest"),
        )
        .drop("message", "answer", "body_offset", "body_length")
    )


def _with_faults(enriched_results: DataFrame) -> DataFrame:
    """Decode responses and add ``fault``, the first validation check that each one fails, if any."""
    fault = (
        F.when(F.col("zone_id").isNull(), "unregistered")
        .when(F.col("abuf").isNull(), "no_message")
        .when(F.col("message").isNull(), "malformed")
        .when(F.col("dst_addr").isNull(), "no_address")
    )
    return with_decoded_messages(explode_responses(enriched_results)).withColumn(
        "fault", fault
    )


def is_zone_key(answer: Column) -> Column:
    """Check whether an answer is a DNSKEY or DS record whose owner exactly matches the row's ``zone_name``."""
    return answer["rr_type"].isin(DNSKEY, DS) & (answer["owner"] == F.col("zone_name"))


def decode_responses(enriched_results: DataFrame) -> DataFrame:
    """Decode results once into rows that can be split with ``select_observations`` and ``select_rejects``.

    A delay measurement yields an observation for each DNSKEY and DS whose owner exactly matches its zone. A
    trust-chain measurement yields one for each response's return code.
    """
    goal = F.col("monitoring_goal")
    fault = F.col("fault")
    answer = F.col("answer")
    is_rejected = fault.isin(*REJECT_REASONS)
    is_valid_trust_response = fault.isNull() & (goal == TRUST_CHAIN)
    answers = F.when(fault.isNull() & goal.isin(*DELAY_GOALS), F.col("message.answers"))
    return (
        _with_faults(enriched_results)
        .withColumn("answer", F.explode_outer(answers))
        .filter(is_rejected | is_valid_trust_response | is_zone_key(answer))
        .select(
            *(
                "zone_id",
                "msm_id",
                "monitoring_goal",
                "query_type",
                "target",
                "ts",
                "vp",
            ),
            F.when(answer["rr_type"] == DNSKEY, answer["algorithm"]).alias("algorithm"),
            *("answer.protocol", "answer.flags", "answer.key_tag"),
            F.when(
                is_valid_trust_response, return_code_name(F.col("message.rcode"))
            ).alias("return_code"),
            *(
                F.when(is_rejected, F.col(name)).alias(name)
                for name in ("prb_id", "dst_addr", "abuf")
            ),
            fault.alias("reason"),
        )
    )


def return_codes(responses: DataFrame) -> DataFrame:
    """Extract observations from trust-chain responses, keeping the registry columns. Invalid responses are dropped."""
    null_key_fields = {name: F.lit(None).cast("int") for name in ("flags", "key_tag")}
    complete = responses.dropna(subset=["abuf", "dst_addr"])
    well_formed = complete.withColumn(
        "message", parse_return_code(from_base64(F.col("abuf")))
    ).dropna(subset="message")
    return well_formed.withColumns(
        {**null_key_fields, "return_code": return_code_name(F.col("message.rcode"))}
    )


def select_observations(decoded_responses: DataFrame) -> DataFrame:
    """Select the observations from the output of ``decode_responses``, without deduplicating them."""
    return decoded_responses.filter(F.col("reason").isNull()).select(
        OBSERVATION_SCHEMA.names
    )


def select_rejects(decoded_responses: DataFrame) -> DataFrame:
    """Select the responses rejected by ``decode_responses``, each with its raw message and ``reason``."""
    return decoded_responses.filter(F.col("reason").isNotNull()).select(
        REJECTED_RESPONSE_SCHEMA.names
    )


def count_response_outcomes(enriched_results: DataFrame) -> DataFrame:
    """Count responses per measurement and ``outcome``, which is either ``used`` or the reason they were discarded."""
    goal = F.col("monitoring_goal")
    has_observation = (goal == TRUST_CHAIN) | (
        goal.isin(*DELAY_GOALS) & F.exists("message.answers", is_zone_key)
    )
    outcome = F.coalesce(
        "fault", F.when(has_observation, "used").otherwise("no_record")
    )
    return (
        _with_faults(enriched_results)
        .groupBy("msm_id", outcome.alias("outcome"))
        .agg(
            F.count("*").alias("responses"),
            F.count_distinct("prb_id").alias("probe_count"),
        )
    )
