"""Test rollover timings on hand-computed histories and on a zone with a large number of keys."""

from __future__ import annotations

import json
from random import Random

from keyturn.plans import rollover
from tests.support import MIDNIGHT_TS, assert_same_rows, run_reference_sql, write_tables

MEASUREMENT_SPECS = {
    1: ("pubdelay", "dnskey", "ns1"),
    2: ("pubdelay", "dnskey", "ns2"),
    3: ("propdelay", "dnskey", "4"),
}


def answer(msm_id: int, seconds: int, key_tags, vp: str = "1_a") -> list[tuple]:
    payloads = (json.dumps({"flags": 256, "key_tag": tag}) for tag in key_tags)
    return [
        (msm_id, *MEASUREMENT_SPECS[msm_id], MIDNIGHT_TS + seconds, vp, payload)
        for payload in payloads
    ]


def write_zone_tables(data_dir, *answers: list[tuple]) -> str:
    return write_tables(
        data_dir,
        zones=[(1, "a.", 3600)],
        measurements=[
            (msm_id, 1, *spec, 0, True) for msm_id, spec in MEASUREMENT_SPECS.items()
        ],
        measurement_data=[row for rows in answers for row in rows],
    )


def test_key_is_safe_one_ttl_after_slowest_server_converges(spark, tmp_path):
    old_tags, all_tags = [1], [1, 2]
    data_dir = write_zone_tables(
        tmp_path,
        *(answer(1, 0, old_tags), answer(1, 1000, all_tags), answer(1, 9000, all_tags)),
        *(
            answer(2, 1100, all_tags),
            answer(2, 1200, old_tags),
            answer(2, 1500, all_tags),
        ),
        *(
            answer(3, 5099, old_tags),
            answer(3, 5100, all_tags),
            answer(3, 5160, old_tags),
            answer(3, 9001, old_tags),
        ),
    )
    expected = (
        1,
        "256",
        2,
        MIDNIGHT_TS + 1000,
        500,
        3600,
        MIDNIGHT_TS + 5100,
        2,
        1,
        60,
    )
    assert_same_rows(rollover.rollover_schedule(spark, data_dir), [expected])


def test_supports_more_new_keys_per_zone_than_fit_in_64_bit_mask(spark, pool, tmp_path):
    rng = Random(3)
    answers = (
        answer(
            msm_id,
            step * 400,
            [tag for tag in range(step + 1) if rng.random() < 0.9],
            vp,
        )
        for step in range(0, 140, 4)
        for msm_id in MEASUREMENT_SPECS
        for vp in ("1_a", "2_a")
    )
    data_dir = write_zone_tables(tmp_path, *answers)
    jobs = [
        rollover.publication_lag,
        rollover.key_regressions,
        rollover.rollover_readiness,
        rollover.pickup_delays,
    ]
    for job, rows in zip(
        jobs, pool.map(lambda job: job(spark, data_dir).collect(), jobs), strict=True
    ):
        assert len({row.key_tag for row in rows}) > 64
        assert_same_rows(rows, run_reference_sql(job.__name__, data_dir))
