"""Tests for the signature jobs against hand-computed expected results. All keys are dummy test values."""

from __future__ import annotations

from keyturn.plans import signatures
from tests.support import (
    MIDNIGHT_TS,
    assert_same_rows,
    encode_base64,
    compute_key_tag,
    write_tables,
)

DAY_S = 86400
OLD_ZSK, NEW_ZSK, STRAY_ZSK = (
    (256, 3, 13, name) for name in (b"old", b"new", b"stray")
)


def ksk(name: str, flags: int = 257) -> tuple:
    return (flags, 3, 13, name.encode())


def get_key_tag(key: tuple) -> int:
    return compute_key_tag(key[0].to_bytes(2) + bytes(key[1:3]) + key[3])


def answer(
    query_type: str,
    offset_s: int,
    keys=(),
    signers=(),
    valid=(-DAY_S, DAY_S),
    **overrides,
) -> dict:
    ts = MIDNIGHT_TS + offset_s
    type_covered = {"soa": 6, "ds": 43, "dnskey": 48}[query_type]
    base_row = {
        "zone_id": 1,
        "monitoring_goal": "pubdelay",
        "query_type": query_type,
        "target": "ns",
        "vp": "1_ns",
    }
    records = {
        "dnskeys": [
            (*key[:3], encode_base64(key[3])) for key in keys if query_type == "dnskey"
        ],
        "ds_records": [(get_key_tag(key), 13) for key in keys if query_type == "ds"],
        "rrsigs": [
            (type_covered, 13, get_key_tag(key), 600, ts + valid[0], ts + valid[1])
            for key in signers
        ],
    }
    return base_row | records | {"ts": ts, "return_code": "NOERROR"} | overrides


def archive(directory, *answers: dict) -> str:
    rows = [row | {"answer_id": answer_id} for answer_id, row in enumerate(answers)]
    return write_tables(
        directory,
        zones=[(1, "a.", 3600)],
        excluded_vps=[(1, "9_ns")],
        signed_answers=rows,
    )


def test_vp_coverage_requires_current_signature_and_matching_key(spark, tmp_path):
    key = ksk("a")
    data_dir = archive(
        tmp_path,
        answer("dnskey", 0, [key], [key, key], valid=(0, 0)),
        answer("dnskey", 1, [key], [key], valid=(-9, -1), vp="2_ns"),
        answer("dnskey", 2, [OLD_ZSK], [key], vp="3_ns"),
        answer("dnskey", DAY_S - 1, [key]),
        *(
            answer("dnskey", 3, [], [key], vp="4_ns"),
            answer("dnskey", 3, [key], [key], vp="9_ns"),
        ),
    )
    group_key = (1, "pubdelay", MIDNIGHT_TS)
    expected = [
        (*group_key, f"13:{get_key_tag(key)}", 257, 3, 3, 1, -1, DAY_S),
        (*group_key, "none", None, 3, 1, 0, None, None),
    ]
    assert_same_rows(signatures.signature_coverage(spark, data_dir), expected)


def test_cache_exposure_window_spans_key_ttl_before_answer_to_answer_ttl_after(
    spark, tmp_path
):
    data_dir = archive(
        tmp_path,
        *(
            answer("dnskey", 0, [OLD_ZSK]),
            answer("dnskey", 100, [OLD_ZSK, NEW_ZSK]),
            answer("dnskey", 9000, [NEW_ZSK]),
        ),
        *(
            answer("soa", offset_s, signers=[NEW_ZSK])
            for offset_s in (3600, 3600, 3601)
        ),
        *(answer("soa", offset_s, signers=[OLD_ZSK]) for offset_s in (8399, 8400)),
        *(
            answer("soa", 50, signers=[OLD_ZSK, NEW_ZSK]),
            answer("soa", 9000, signers=[STRAY_ZSK]),
        ),
        answer("soa", 7000, signers=[NEW_ZSK], monitoring_goal="propdelay"),
    )
    rollover_df = signatures.signature_rollover(spark, data_dir)
    offset_exprs = [
        f"{name} - {MIDNIGHT_TS}"
        for name in ("first_signed", "last_signed", "first_resolved")
    ]
    assert_same_rows(
        rollover_df.selectExpr(
            "key_tag", *offset_exprs, "exposed", "used_early", "dropped_early"
        ),
        [
            (get_key_tag(NEW_ZSK), 50, 3601, 7000, 1, True, False),
            (get_key_tag(OLD_ZSK), 50, 8400, None, 1, False, True),
            (get_key_tag(STRAY_ZSK), 9000, 9000, None, 1, True, True),
        ],
    )


def test_outage_has_single_cause_and_spans_days_and_unclassified_answers(
    spark, tmp_path
):
    key, keys = ksk("a"), [ksk("a"), OLD_ZSK]
    data_dir = archive(
        tmp_path,
        *(
            answer("soa", -2),
            answer("dnskey", -1, keys),
            answer("ds", 0, [key], target="parent"),
        ),
        *(
            answer("dnskey", 0, keys, [key], valid=(-9, -1)),
            answer("ds", DAY_S),
            answer("dnskey", DAY_S, keys, [key]),
        ),
        *(
            answer("ds", 2 * DAY_S, [key]),
            answer("dnskey", 2 * DAY_S, keys, [key], valid=(-9, -1)),
        ),
        *(
            answer("dnskey", 3 * DAY_S, [OLD_ZSK], [key]),
            answer("dnskey", 4 * DAY_S, keys),
        ),
        *(
            answer("dnskey", 4 * DAY_S, keys, [key], vp="2_ns"),
            answer("soa", 5 * DAY_S),
        ),
        answer("soa", 6 * DAY_S, signers=[OLD_ZSK], valid=(1, 9)),
    )
    day_exprs = [
        f"({name} - {MIDNIGHT_TS}) DIV {DAY_S}"
        for name in ("first_ts", "last_ts", "next_ts")
    ]
    assert_same_rows(
        signatures.signing_outages(spark, data_dir).selectExpr(
            "query_type", *day_exprs, "polls", "cause"
        ),
        [
            *(("dnskey", 0, 2, 3, 2, "expired"), ("dnskey", 3, 3, 4, 1, "no_anchor")),
            *(("soa", 5, 5, 6, 1, "unsigned"), ("soa", 6, 6, None, 1, "premature")),
        ],
    )


def test_trust_requires_30_consecutive_days_and_revocation_requires_trusted_successor(
    spark, tmp_path
):
    # One character per answer, ten days apart: published (s), revoked and self-signed (r), or revoked but unsigned (u).
    cases = {
        "srrrrr....": (0, 10, "no_successor"),
        ".ssssrrrr.": (40, 50, "revoked"),
        "..sssurrr.": (None, 60, "removed_early"),
        "..ssssssss": (50, None, "valid"),
        ".ss.ssss..": (70, None, "missing"),
        "...sss....": (None, None, "abandoned"),
        ".......sss": (None, None, "pending"),
    }

    def get_keys(step: int, states: str) -> list[tuple]:
        return [
            ksk(history, 257 if history[step] == "s" else 385)
            for history in cases
            if history[step] in states
        ]

    data_dir = archive(
        tmp_path,
        *(
            answer("dnskey", n * 10 * DAY_S, get_keys(n, "sru"), get_keys(n, "r"))
            for n in range(10)
        ),
    )
    day_exprs = [
        f"({name} - {MIDNIGHT_TS}) DIV {DAY_S}" for name in ("trusted_ts", "revoked_ts")
    ]
    timers = signatures.trust_anchor_timers(spark, data_dir).selectExpr(
        "public_key", *day_exprs, "verdict"
    )
    assert_same_rows(
        timers,
        [
            (encode_base64(history.encode()), *expected)
            for history, expected in cases.items()
        ],
    )


def test_ds_rollover_is_proven_safe_only_by_polls_within_overlap(spark, tmp_path):
    old_key, new_key = ksk("old"), ksk("new")
    keys_by_state = {"o": [old_key], "b": [old_key, new_key], "n": [new_key], "-": []}
    # Hourly (parent, child) states per zone: old key (o), both keys (b), new key (n) or none (-).
    histories = {1: ("obbn", "obbn"), 2: ("o-nn", "oobn"), 3: ("oobn", "onnn")}
    histories |= {4: ("obbb", "obbn"), 5: ("bbnn", "bbnn")}
    rows = [
        answer(
            query_type,
            3600 * hour,
            keys_by_state[state if query_type == "ds" else "b"],
            keys_by_state[state],
            zone_id=zone,
        )
        for zone, history in histories.items()
        for query_type, states in zip(("ds", "dnskey"), history, strict=True)
        for hour, state in enumerate(states)
    ]
    data_dir = write_tables(
        tmp_path, zones=[(zone, "a.") for zone in histories], signed_answers=rows
    )
    key_ids = f"13:{get_key_tag(new_key)}", f"13:{get_key_tag(old_key)}"
    expected = [
        (1, *key_ids, MIDNIGHT_TS + 3600, 3600, 10800, 3600, 10800, "enough"),
        (2, *key_ids, MIDNIGHT_TS + 7200, 0, 10800, -7200, 3600, "unproven"),
        (3, *key_ids, MIDNIGHT_TS + 7200, -7200, 0, 3600, 10800, "too_short"),
        (4, *key_ids, MIDNIGHT_TS + 3600, 3600, 10800, None, None, "unfinished"),
    ]
    assert_same_rows(signatures.ds_rollover_timing(spark, data_dir), expected)


def test_zone_copy_is_stale_when_served_over_one_polling_interval_after_newer_copy(
    spark, tmp_path
):
    def make_soa_answer(offset_s: int, expiry: int, target: str = "slow") -> dict:
        return answer(
            "soa",
            offset_s,
            signers=[OLD_ZSK],
            valid=(-DAY_S, expiry - offset_s),
            target=target,
        )

    data_dir = archive(
        tmp_path,
        *(
            make_soa_answer(0, DAY_S + 1, "fast"),
            make_soa_answer(5 * DAY_S, 9 * DAY_S, "fast"),
        ),
        *(
            make_soa_answer(300, DAY_S),
            make_soa_answer(301, DAY_S),
            answer("soa", 400, target="slow"),
            make_soa_answer(3 * DAY_S, DAY_S),
        ),
        *(
            make_soa_answer(4 * DAY_S, DAY_S),
            make_soa_answer(4 * DAY_S, DAY_S + 1),
            make_soa_answer(6 * DAY_S, DAY_S + 1),
        ),
    )
    expected = [
        (
            1,
            "slow",
            MIDNIGHT_TS + 301,
            MIDNIGHT_TS + 3 * DAY_S,
            MIDNIGHT_TS + 4 * DAY_S,
            2,
            3 * DAY_S,
            -2 * DAY_S,
        ),
        (
            1,
            "slow",
            MIDNIGHT_TS + 6 * DAY_S,
            MIDNIGHT_TS + 6 * DAY_S,
            None,
            1,
            DAY_S,
            1 - 5 * DAY_S,
        ),
    ]
    assert_same_rows(signatures.stale_zone_copies(spark, data_dir), expected)
