"""Test column expressions against hand-computed values."""

from __future__ import annotations

import base64
import json
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyturn.functions import addresses, binary, json_values, keys, shares, times
from tests.support import MIDNIGHT_TS

# The example key from RFC 4034, section 5.4.
RFC_KEY = base64.b64decode(
    "AQOeiiR0GOMYkDshWoSKz9XzfwJr1AYtsmx3TGkJaNXVbfi/2pHm822aJ5iI9BMzNXxeYCmZDRD99WYwYqUSdjMmmAphXdvx"
    "egXd/M5+X7OrzKBaMbCVdFLUUh6DhweJBjEVv5f2wwjM9XzcnOf+EPbtG9DMBmADjFDc2w/rljwvFw=="
)


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, data_type: str, expected: dict):
        input_df = spark.createDataFrame(
            [(value,) for value in expected], f"value {data_type}"
        )
        results = [
            row[0] for row in input_df.select(column_fn(F.col("value"))).collect()
        ]
        assert dict(zip(expected, results, strict=True)) == expected

    return assert_outputs


def test_key_tag_and_ds_digest_match_rfc_example(check):
    def build_rdata(key):
        return keys.dnskey_rdata(F.lit(256), F.lit(3), F.lit(5), key)

    check(lambda key: keys.key_tag(build_rdata(key)), "binary", {RFC_KEY: 60485})
    check(
        lambda key: keys.ds_digest(
            F.lit(1), F.lit("DSkey.example.com."), build_rdata(key)
        ),
        "binary",
        {RFC_KEY: "2bb183af5f22588179a53b0a98631fad1a292118"},
    )


def test_key_tag_handles_odd_length_empty_key_and_carry(check):
    expected = {
        b"\1\0\3\x0d\1\2\3": 2063,
        b"\1\0\3\x0d": 1037,
        b"\1\1\3\x0d" + b"\xff" * 6: 1038,
        None: None,
    }
    check(keys.key_tag, "binary", expected)


def test_from_base64_decodes_only_padded_standard_base64(check):
    valid_pattern = re.compile(r"([A-Z/]{4})*([A-Z/]{2}==|[A-Z/]{3}=)?")
    texts = [
        "".join(text) for size in range(5) for text in product("Q/= -\xe9", repeat=size)
    ]
    texts += [prefix + text for prefix in ("QUJD", "QQ==") for text in texts]
    check(
        binary.from_base64,
        "string",
        {t: base64.b64decode(t) if valid_pattern.fullmatch(t) else None for t in texts},
    )


def test_to_base64_does_not_wrap_long_output(check):
    check(
        binary.to_base64,
        "binary",
        {RFC_KEY: base64.b64encode(RFC_KEY).decode(), b"": ""},
    )


def test_report_percent_matches_numpy_and_serializes_with_at_most_two_decimals(spark):
    pairs_df = spark.range(1, 401).selectExpr(
        "id AS whole", "explode(sequence(0, id)) AS part"
    )
    share = shares.report_percent("part", "whole")
    result_pdf = pairs_df.select(
        "*", share.alias("share"), F.to_json(F.array(share)).alias("text")
    ).toPandas()
    assert (
        result_pdf.share == np.round(result_pdf.part / result_pdf.whole * 100, 2)
    ).all()
    assert list(result_pdf.text) == [json.dumps([value]) for value in result_pdf.share]


def test_report_percent_rounds_half_to_even_and_is_null_for_zero_denominator(check):
    check(
        lambda denominator: shares.report_percent(F.lit(1), denominator),
        "long",
        {32: 3.12, 0: None},
    )


def test_buckets_are_left_closed_before_and_after_origin(check):
    check(
        lambda ts: times.bucket_start(ts, 300, 100),
        "long",
        {399: 100, 400: 400, 99: -200, -201: -500},
    )


def test_format_minute_uses_utc(check):
    expected = {
        MIDNIGHT_TS + 3719: "2025-03-10 01:01",
        MIDNIGHT_TS - 1: "2025-03-09 23:59",
        -1: "1969-12-31 23:59",
    }
    check(times.format_minute, "long", expected)


def test_utc_date_clamps_out_of_range_timestamps(check):
    check(
        lambda ts: times.utc_date(ts).cast("string"),
        "long",
        {2**62: "9999-12-31", -(2**62): "0001-01-01"},
    )


def test_parse_minute_requires_valid_time_in_exact_format(check):
    invalid = [
        "2025-02-29 00:00",
        "2025-03-10 24:00",
        "2025-3-10 00:00",
        " 2025-03-10 00:00",
        "2025-03-10",
        "",
        None,
    ]
    check(
        times.parse_minute,
        "string",
        {"2025-03-10 00:01": MIDNIGHT_TS + 60} | dict.fromkeys(invalid),
    )


def test_vp_splits_on_first_underscore(check):
    expected = {"7_a_b": ["7", "a_b"], "7": ["7", ""], "_": ["", ""], "": ["", ""]}
    check(
        lambda vp: F.array(addresses.vp_probe(vp), addresses.vp_address(vp)),
        "string",
        expected,
    )


def test_detects_local_addresses(check):
    local = [
        "::1",
        "10.0.0.1",
        "127.0.0.53",
        "172.16.0.1",
        "172.31.9.9",
        "192.168.1.1",
        "fc00::1",
        "fd::",
        "fe80::1",
    ]
    non_local = [
        "::10",
        "::1\n",
        "100.0.0.1",
        "172.15.0.1",
        "172.32.0.1",
        "172.160.0.1",
        "FD00::1",
        "fe801::",
        "",
    ]
    check(
        addresses.is_local,
        "string",
        dict.fromkeys(local, True) | dict.fromkeys(non_local, False),
    )


def test_detects_trailing_text_after_json_value(check):
    valid = ['{"a": 1}', ' [1, {"b": "}"}] ']
    malformed = ['{"a": 1} x', '{"a": 1},{"a": 2}', '{"a": 1},0] x', '{"a": ', ""]
    check(
        lambda _: json_values.is_single_json_value("value"),
        "string",
        {text: text in valid for text in valid + malformed},
    )
