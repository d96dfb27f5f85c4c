"""Generate small input tables full of edge cases. All data, including keys and malformed text, is synthetic.

Timestamps lie on a coarse grid with one-second offsets, so that ties and range boundaries are exercised.
"""

from __future__ import annotations

import hashlib
import json
import struct
from datetime import UTC, datetime
from itertools import count
from random import Random

from tests.support import (
    MIDNIGHT_TS,
    QNAME_POINTER,
    encode_base64,
    compute_key_tag,
    encode_dns_message,
    encode_dns_name,
    encode_dns_record,
)

START_TS = MIDNIGHT_TS + 86400 - 3 * 3600
STEP_S, STEPS = 600, 72

ZONES = [
    (1, "one.test.", 1800, 1800, 600, "ok.one.test", "bad.one.test"),
    (2, "two.test.", 2500, 7000, 420, None, "bad.two.test"),
    (3, "tr\xe8s.Test.", None, 0, -5, "ok.three.test", None),
    (4, ".", 1201, 601, 1300, "ok", "bad"),
    (5, "five.test", 2**31 - 1, 86400, 2**31 - 1, None, None),
    (-6, "unmeasured.test.", 1, 1, 1, None, None),
]
MEASUREMENT_SPECS = [
    *(
        ("pubdelay", "dnskey", target)
        for target in ("192.0.2.1", "192.0.2.1", "2001:DB8::1", 'q"\\\xe9/')
    ),
    ("pubdelay", "ds", "198.51.100.1"),
    *(
        ("propdelay", query_type, family)
        for query_type in ("dnskey", "ds")
        for family in "46"
    ),
    *(
        ("trustchain", query_type, family)
        for query_type in ("valid", "valid", "bogus")
        for family in "46"
    ),
    ("pubdelay", "valid", "4"),
    ("propdelay", "rrsig", "4"),
    ("trustchain", "dnskey", "4"),
    ("trustchain", "valid", "5"),
    ("groundtruth", "dnskey", "4"),
    ("", "", ""),
]
# Zone 2 has no stored rows before midnight, so fetching these measurements shifts its bucket origins.
UNFETCHED_IDS = (200, 208)
VANTAGE_POINTS = [
    *(
        (1, "203.0.113.9"),
        (1, "10.0.0.1"),
        (2, "203.0.113.9"),
        (2, "172.32.0.1"),
        (3, "172.16.0.1"),
    ),
    *(
        (4, "172.32.0.1"),
        (4, "a_b"),
        (5, "::1"),
        (5, "::10"),
        (-6, ""),
        (7, "\U0001f511"),
        (8, "～"),
    ),
]
EDGE_CASE_VALS = [
    *(
        '{"key_tag": 7',
        '{"key_tag": 7} x',
        '{"key_tag": 7}{"key_tag": 8}',
        '[{"key_tag": 7}]',
        "{'key_tag': 7}",
    ),
    *(
        "",
        "null",
        "7",
        "{}",
        '{"Key_tag": 7}',
        '{"key_tag": "7"}',
        '{"key_tag": 7.0}',
        '{"key_tag": 07}',
    ),
    *(
        '{"key_tag": 2147483648}',
        '{"key_tag": -2147483648}',
        ' {"key_tag":7,"x":{"flags":1}}\n',
    ),
    *(
        '{"flags": "256", "key_tag": 7}',
        '{"flags": -1, "key_tag": 7}',
        '{"flags": [256], "key_tag": 9}',
    ),
    *(
        '{"return_code": null}',
        '{"return_code": 2}',
        '{"return_code": ""}',
        '{"return_code": "noerror"}',
    ),
    *('{"return_code": "NO\\u0045RROR"}', '{"return_code": "SERVFAIL", "key_tag": 7}'),
]
EDGE_CASE_LINES = [
    *(
        None,
        "",
        " \t",
        "[]",
        "null",
        "7",
        '"text"',
        "<html>504</html>",
        '{"error": {"status": 429}}',
        "[1, null, []]",
    ),
    '{"msm_id": 101, "prb_id": 1, "timestamp": 5} and more',
    '{"msm_id": 101, "prb_id": 1, "timestamp": 5.0}',
    '{"msm_id": 101, "prb_id": true, "timestamp": 5}',
    '{"msm_id": 101, "prb_id": 9223372036854775808, "timestamp": 5}',
    '{"MSM_ID": 101, "prb_id": 1, "timestamp": 5}',
    '{"msm_id": 101, "prb_id": 1, "timestamp": 5, "stored_timestamp": "6", "resultset": "none"}\r',
    '{"msm_id": 101,\r"prb_id": 1,\n"timestamp": 5, "resultset": [null, 4, {}, {"result": {"abuf": 4}}]}',
    '{"msm_id": 101, "prb_id": 1, "timestamp": 5, "resultset": null, "dst_addr": 4, "result": "lost"}',
    '["{\\"msm_id\\": 101, \\"prb_id\\": 1, \\"timestamp\\": 5}"]',
]


def _make_dnskey_rdata(flags: int, public_key: bytes) -> bytes:
    return struct.pack("!HBB", flags, 3, 13) + public_key


# (RDATA, publication start step, exclusive end step). The first two keys have colliding key tags.
KEYS = [
    (_make_dnskey_rdata(256, b"\1\2\3"), -99, 40),
    (_make_dnskey_rdata(256, b"\3\2\1"), -99, 40),
    (_make_dnskey_rdata(256, b"\xff" * 1300), 20, 999),
    (_make_dnskey_rdata(257, b"old"), -99, 30),
    (_make_dnskey_rdata(385, b"old"), 30, 50),
    (_make_dnskey_rdata(257, b"new!"), 25, 999),
    (_make_dnskey_rdata(0, b""), 10, 15),
]
DIGEST_ALGORITHMS = {
    1: hashlib.sha1,
    2: hashlib.sha256,
    4: hashlib.sha384,
    3: hashlib.md5,
}


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    return _EdgeCaseGenerator(Random(seed)).tables()


class _EdgeCaseGenerator:
    def __init__(self, rng: Random) -> None:
        self.random, self.pick = rng, rng.choice
        self.names = {zone[0]: zone[1] for zone in ZONES} | {99: "unknown.test."}
        self.measurements = [
            (
                zone_id * 100 + idx,
                zone_id,
                *spec,
                self.time(rng.randrange(-3, 12)),
                rng.random() < 0.8,
            )
            for zone_id in (1, 2, 3, 4, 5, 99)
            for idx, spec in enumerate(MEASUREMENT_SPECS)
        ]

    def tables(self) -> dict[str, list]:
        commands = self.commands()
        return {
            "zones": ZONES,
            "nameservers": self.nameservers(),
            "zone_keys": self.zone_keys(),
            "measurements": [row for row in self.measurements if not self.chance(0.04)],
            "measurement_data": self.stored_rows(),
            "raw_results": self.results(0.12),
            "result_lines": self.lines(),
            "excluded_vps": [
                (self.zone(), self.pick([None, self.vp(), self.vp() + " "]))
                for _ in range(24)
            ],
            "exclusion_edits": self.edits(),
            "monitor_commands": commands,
            "platform_replies": self.replies(commands),
            "signed_answers": self.archive(),
        }

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def zone(self) -> int:
        return self.pick(list(self.names))

    def vp(self) -> str:
        return "{}_{}".format(*self.pick(VANTAGE_POINTS))

    def time(self, step: int) -> int:
        return START_TS + step * STEP_S + self.pick([0, 0, 0, 1, -1, 300])

    def polls(self, steps: range, density: float):
        for step in steps:
            if not self.chance(0.2):
                yield from (
                    (step, *vp) for vp in VANTAGE_POINTS if self.chance(density)
                )

    def keys_at(self, step: int, query_type: str) -> list[bytes]:
        lagged_step = step - self.pick([0, 0, 0, 1, 9])
        published_keys = [
            rdata for rdata, start, stop in KEYS if start <= lagged_step < stop
        ]
        return (
            [rdata for rdata in published_keys if rdata[1] == 1][:1]
            if query_type == "ds"
            else published_keys
        )

    def rcode(self, step: int, probe_id: int, query_type: str) -> int:
        if self.chance(0.04):
            return self.pick([0, 2, 3, 5, 9])
        if probe_id in (2, 4, 7) and 24 <= step % 40 < 38:
            return 2
        return 0 if query_type == "valid" or probe_id in (3, 5) else 2

    def payloads(
        self, step: int, probe_id: int, goal: str, query_type: str
    ) -> list[str]:
        if self.chance(0.04):
            return [self.pick(EDGE_CASE_VALS)]
        if goal == "trustchain":
            rcode_names = {0: "NOERROR", 2: "SERVFAIL"}
            records = [
                {
                    "return_code": rcode_names.get(
                        self.rcode(step, probe_id, query_type), "REFUSED"
                    )
                }
            ]
        else:
            as_ds = (query_type == "ds") != self.chance(0.01)
            dnskey_fields = {"algorithm": self.pick([13, 8]), "protocol": 3}
            records = [
                ({} if as_ds else dnskey_fields | {"flags": int.from_bytes(rdata[:2])})
                | {"key_tag": compute_key_tag(rdata)}
                for rdata in self.keys_at(step, query_type)
            ]
        reformatted_duplicates = [
            json.dumps(record, separators=",:", sort_keys=True)
            for record in records
            if self.chance(0.05)
        ]
        return [*map(json.dumps, records), *reformatted_duplicates]

    def stored_rows(self) -> list[tuple]:
        rows = []
        for msm_id, zone_id, goal, query_type, target, *_ in self.measurements:
            end_step = (
                0
                if msm_id in UNFETCHED_IDS
                else self.pick([0, 45, 60, 60, 66, STEPS + 2])
            )
            steps = range(19 if zone_id == 2 else 0, end_step)
            for step, probe_id, address in self.polls(
                steps, 0.5 if goal == "trustchain" else 0.15
            ):
                vp = (
                    self.pick(["", "7", "_"])
                    if self.chance(0.01)
                    else f"{probe_id}_{address}"
                )
                row = (
                    msm_id,
                    goal,
                    query_type,
                    "retyped" if self.chance(0.01) else target,
                    self.time(step),
                    vp,
                )
                rows += [
                    (*row, vals)
                    for vals in self.payloads(step, probe_id, goal, query_type)
                ]
        self.random.shuffle(rows)
        return rows + rows[:50]

    def record(self, rdata: bytes, zone_name: str, as_ds: bool) -> bytes:
        owner = self.pick(
            [QNAME_POINTER] * 8
            + [
                encode_dns_name(zone_name),
                encode_dns_name(zone_name.upper()),
                b"\1x" + QNAME_POINTER,
            ]
        )
        ttl = self.pick([0, 601, 1800, 1801, 2**32 - 1])
        if not as_ds:
            return encode_dns_record(owner, self.pick([48] * 9 + [46]), rdata, ttl)
        digest_type = self.pick(list(DIGEST_ALGORITHMS))
        digest = DIGEST_ALGORITHMS[digest_type](
            encode_dns_name(zone_name).lower() + rdata
        ).digest()
        ds_header = struct.pack(
            "!HBB", compute_key_tag(rdata), self.pick([13] * 9 + [8]), digest_type
        )
        return encode_dns_record(
            owner, 43, ds_header + self.pick([digest] * 8 + [digest[::-1], b""]), ttl
        )

    def response(
        self,
        step: int,
        probe_id: int,
        address: str,
        zone_id: int,
        goal: str,
        query_type: str,
    ) -> dict:
        zone_name = self.names[zone_id]
        if goal == "trustchain":
            wire = encode_dns_message(
                zone_name, rcode=self.rcode(step, probe_id, query_type)
            )
        else:
            as_ds = (query_type == "ds") != self.chance(0.02)
            records = [
                self.record(rdata, zone_name, as_ds)
                for rdata in self.keys_at(step, query_type)
            ]
            wire = encode_dns_message(zone_name, records, truncated=self.chance(0.1))
        offset = self.random.randrange(len(wire))
        corrupt_abufs = [
            *(
                encode_base64(wire[:offset]),
                encode_base64(
                    wire[:offset] + self.random.randbytes(1) + wire[offset + 1 :]
                ),
                None,
                "",
                "!!",
            ),
            *(
                encode_base64(wire).rstrip("="),
                encode_base64(wire) + "\n",
                encode_base64(wire[:12] + QNAME_POINTER + wire[12:]),
            ),
        ]
        abuf = self.pick(corrupt_abufs) if self.chance(0.12) else encode_base64(wire)
        rt = (
            self.pick([None, -1.0, 0.0, float("inf")])
            if self.chance(0.1)
            else self.random.uniform(1, 99)
        )
        return {
            "dst_addr": None if self.chance(0.03) else address,
            "error": '{"timeout":5000}' if self.chance(0.05) else None,
            "result": None if self.chance(0.03) else {"rt": rt, "abuf": abuf},
        }

    def results(self, density: float) -> list[dict]:
        rows = []
        for msm_id, zone_id, goal, query_type, *_ in self.measurements:
            steps = range(
                0 if msm_id in UNFETCHED_IDS else self.pick([0, 40, 55]), STEPS
            )
            for step, probe_id, address in self.polls(
                steps, density * (4 if goal == "trustchain" else 1)
            ):
                ts = self.time(step)
                inline, nested = (
                    self.response(step, probe_id, address, zone_id, goal, query_type)
                    for _ in range(2)
                )
                resultset = self.pick(
                    [None, None, [nested], [None, nested, inline], []]
                )
                row = {
                    "msm_id": msm_id,
                    "prb_id": probe_id,
                    "timestamp": ts,
                    **inline,
                    "resultset": resultset,
                }
                for _ in range(self.pick([1] * 9 + [2])):
                    rows.append(
                        row
                        | {
                            "stored_timestamp": self.pick(
                                [None, ts - 9, ts + 20, ts + 300, ts + 301]
                            )
                        }
                    )
        self.random.shuffle(rows)
        return rows

    def lines(self) -> list[tuple]:
        def serialize_result(result: dict) -> str:
            fields = [
                (name, value)
                for name, value in result.items()
                if value is not None or self.chance(0.2)
            ]
            fields = [
                (name, str(value) if self.chance(0.02) else value)
                for name, value in fields
            ]
            self.random.shuffle(fields)
            text = json.dumps(
                dict(fields, note="gr\xfc\xdf "), ensure_ascii=self.chance(0.5)
            )
            return text.replace("Infinity", "12").replace("/", self.pick(["/", "\\/"]))

        object_lines = list(map(serialize_result, self.results(0.01)))
        array_lines = [
            f"[{', '.join(self.random.sample(object_lines, 5))}, 7]" for _ in range(8)
        ]
        truncated_lines = [
            line[: self.random.randrange(len(line))]
            for line in object_lines[:8] + array_lines[:2]
        ]
        return [
            (n, f"file-{n % 3}", line)
            for n, line in enumerate(
                object_lines + array_lines + truncated_lines + EDGE_CASE_LINES
            )
        ]

    def nameservers(self) -> list[tuple]:
        address_lists = [
            None,
            "",
            " ,",
            "192.0.2.1,192.0.2.1,",
            "2001:DB8::1\x0b192.0.2.1\r\n198.51.100.1",
            "a\xa0b\f::1",
        ]
        relationships = ["child", "child", "parent", "parent", "Child"]
        return [
            (
                50 - n,
                self.zone(),
                self.pick(relationships),
                f"ns{n}.x.test",
                self.pick(address_lists),
            )
            for n in range(50)
        ]

    def zone_keys(self) -> list[tuple]:
        def make_base64_variants(rdata: bytes) -> list:
            text = encode_base64(rdata[4:])
            return [text] * 6 + [
                f" {text[:3]}\n\t{text[3:]}",
                text.rstrip("="),
                text + "=",
                "<hsm>",
                "=",
                None,
            ]

        ids = count()
        return [
            (
                *(
                    next(ids),
                    zone_id,
                    self.pick([rdata[0] * 256 + rdata[1]] * 12 + [None, -1, 65536]),
                ),
                *(
                    self.pick([3] * 12 + [None, 256]),
                    self.pick([13] * 12 + [1, -1]),
                    self.pick(make_base64_variants(rdata)),
                ),
            )
            for zone_id in self.names
            for rdata, *_ in KEYS * 3
        ]

    def edits(self) -> list[tuple]:
        operations = ["add", "add", "remove", "remove", "ADD", None]
        return [
            (
                n,
                self.zone(),
                self.pick([self.vp()] * 9 + [None]),
                self.pick(operations),
                self.pick([1, 2, 3]),
            )
            for n in range(150)
        ]

    def date(self, step: int) -> str | None:
        if self.chance(0.06):
            return self.pick(
                [
                    "",
                    "2025-02-29 10:00",
                    "2025-03-10 24:00",
                    "2025-3-10 10:00",
                    "2025-03-10T10:00",
                    "0000-01-01 00:00",
                ]
                + [
                    "2025-03-10 10:00\n",
                    "2025-03-10 10:00:00",
                    "0001-01-01 00:00",
                    "9999-12-31 23:59",
                ]
            )
        formatted = datetime.fromtimestamp(START_TS + step * STEP_S, UTC).strftime(
            "%Y-%m-%d %H:%M"
        )
        return self.pick([formatted, formatted, None])

    def commands(self) -> list[tuple]:
        goals = ["pubdelay", "propdelay", "trustchain"] * 7 + [
            "groundtruth",
            "Pubdelay",
            None,
        ]
        actions = ["start", "start", "stop", "status", "status", "status"] * 3 + [
            "status ",
            None,
        ]
        rows = []
        for command_id in range(260):
            issued_step = self.random.randrange(STEPS)
            goal = self.pick(goals)
            start_step = issued_step + self.pick([-30, -9, 0, 0, 3])
            end_step = start_step + self.pick(
                [5] if goal == "groundtruth" else [-1, 0, 12, 40]
            )
            spec = (
                goal,
                self.pick(["dnskey", "ds"] * 6 + ["DS", None]),
                self.pick(actions),
            )
            rows.append(
                (
                    command_id,
                    self.zone(),
                    self.time(issued_step),
                    *spec,
                    self.date(start_step),
                    self.date(end_step),
                )
            )
        return rows + [(1000 + row[0], *row[1:]) for row in rows[:10]]

    def replies(self, commands: list[tuple]) -> list[tuple]:
        rows = []
        for command_id, zone_id, issued_ts, *_ in commands:
            for pos in (0, 1, 2, 3, 4, None, None, None, None):
                zone_msm_id = zone_id * 100 + self.random.randrange(
                    len(MEASUREMENT_SPECS)
                )
                msm_id = self.pick(
                    [
                        None,
                        zone_msm_id,
                        zone_msm_id,
                        self.random.randrange(20000, 20040),
                    ]
                )
                rows += [
                    (
                        command_id,
                        pos,
                        msm_id,
                        self.chance(0.8),
                        issued_ts + self.pick([1, 2]),
                    )
                ] * self.pick([1, 2])
        return rows

    def spoilt(self, records: list[tuple]) -> list | None:
        """Randomly inject a duplicate, a null element or null fields into the records, or occasionally return None."""
        noisy_records = [
            tuple(None if self.chance(0.003) else field for field in record)
            for record in records
        ]
        return (
            None
            if self.chance(0.01)
            else noisy_records + self.pick([[]] * 8 + [noisy_records[:1], [None]])
        )

    def signed_answer(self, step: int, ts: int, query_type: str) -> tuple:
        published_keys = (
            self.keys_at(step, "dnskey")
            if self.chance(0.15)
            else [k for k, start, stop in KEYS if start <= step < stop]
        )
        dnskeys = [
            (
                int.from_bytes(k[:2]),
                3,
                13,
                self.pick([" "] + [""] * 70 + ["!"]) + encode_base64(k[4:]),
            )
            for k in published_keys
        ]
        signing_keys = [
            k
            for k in self.keys_at(step + self.pick([0, 0, 2]), "dnskey")
            if k[1] % 2 != (query_type == "soa")
        ]
        type_covered = self.pick([{"soa": 6, "ds": 43}.get(query_type, 48)] * 15 + [1])
        validity_periods = [(ts - 99, ts + 99)] * 5 + [
            (ts - 30 * 86400, ts - 9 * 86400)
        ]
        validity_periods += [
            (ts, ts),
            (ts - 99, ts - 1),
            (ts + 1, ts + 99),
            (ts + 1, ts - 1),
        ]
        rrsigs = [
            (
                type_covered,
                self.pick([13] * 20 + [8]),
                compute_key_tag(key),
                self.pick([-1, 0, 1, 3 * 86400]),
                *self.pick(validity_periods),
            )
            for key in signing_keys
            if self.chance(0.8)
        ]
        ds_records = [
            (compute_key_tag(key), 13)
            for key in self.keys_at(step, "ds")
            if self.chance(0.9)
        ]
        return self.spoilt(dnskeys), self.spoilt(ds_records), self.spoilt(rrsigs)

    def archive(self) -> list[tuple]:
        """Generate ``signed_answers`` rows with a per-zone polling interval of one or more days."""
        rows = []
        for zone_id, interval_days in {1: 1, 2: 3, 3: 6, 4: 8, 5: 3, 99: 3}.items():
            steps = range(22 if zone_id == 3 else 0, 28 if zone_id == 5 else STEPS)
            for step, probe_id, address in self.polls(steps, 0.5):
                ts = (
                    MIDNIGHT_TS
                    + (step - 99) * interval_days * 86400
                    + self.pick([0, 0, 0, 1, -1, 1800, 2500])
                )
                goal = self.pick(["pubdelay"] * 12 + ["propdelay"] * 4 + ["trustchain"])
                query_type = self.pick(["dnskey", "soa"] * 5 + ["ds"] * 3 + ["a"])
                target = self.pick(["ns1", "ns2"])
                poll = (
                    len(rows),
                    zone_id,
                    goal,
                    query_type,
                    target,
                    ts,
                    f"{probe_id}_{address}",
                )
                return_code = self.pick(["NOERROR"] * 20 + ["SERVFAIL", None])
                rows.append(
                    (*poll, return_code, *self.signed_answer(step, ts, query_type))
                )
        return rows
