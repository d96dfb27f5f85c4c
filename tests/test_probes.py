"""Compare probe connected components and set covers with pure-Python reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest

from keyturn.plans.probes import probe_cover, resolver_groups
from tests.support import assert_same_rows, write_tables

LOCAL_RESOLVER = "192.168.1.1"


def make_probe_resolver_edges() -> list[tuple[int, str]]:
    """Build edges for a long shuffled chain, a ring, a hub, a random graph, and probes with only a local resolver."""
    rng = Random(3)
    chain = rng.sample(range(-150, 150), 300)
    return [
        *(
            (probe, f"chain-{position + offset}")
            for position, probe in enumerate(chain)
            for offset in (0, 1)
        ),
        *(
            (1000 + n, f"ring-{(n + offset) % 9}")
            for n in range(9)
            for offset in (0, 1, 2)
        ),
        *(
            (2000 + n, address)
            for n in range(200)
            for address in ("hub", f"spoke-{n % 7}", LOCAL_RESOLVER)
        ),
        *(
            (3000 + rng.randrange(150), f"tangle-{rng.randrange(120)}")
            for _ in range(300)
        ),
        *((4000 + n, LOCAL_RESOLVER) for n in range(3)),
    ]


@pytest.fixture(scope="module")
def shared() -> dict[int, set[str]]:
    addresses_by_probe = defaultdict(set)
    for probe, address in make_probe_resolver_edges():
        addresses_by_probe[probe] |= {address} - {LOCAL_RESOLVER}
    return addresses_by_probe


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    edge_rows = [
        (1, probe, 0, None, address)
        for probe, address in make_probe_resolver_edges() * 2
    ]
    ignored_rows = [
        (2, 4000, 0, None, "hub"),
        (3, 4001, 0, None, "hub"),
        (1, 5000, 0, None, None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("graph"),
        zones=[(1, "a.")],
        measurements=[
            (1, 1, "trustchain", "valid", "4", 0, True),
            (2, 1, "pubdelay", "ds", "hub", 0, True),
        ],
        raw_results=edge_rows + ignored_rows,
    )


def test_resolver_groups_match_connected_components(spark, data_dir, shared):
    groups: list[tuple[set, set]] = []
    for probe, addresses in shared.items():
        overlapping = [group for group in groups if group[1] & addresses]
        merged = (
            {probe}.union(*(group[0] for group in overlapping)),
            addresses.union(*(group[1] for group in overlapping)),
        )
        groups = [group for group in groups if group not in overlapping] + [merged]
    expected = [
        (probe, min(probes), len(probes), len(addresses))
        for probes, addresses in groups
        for probe in probes
    ]
    assert_same_rows(resolver_groups(spark, data_dir), expected)


def test_probe_cover_is_complete_non_redundant_and_close_to_greedy_size(
    spark, pool, data_dir, shared
):
    cover, rerun_cover = pool.map(
        lambda _: probe_cover(spark, data_dir).collect(), range(2)
    )
    assert_same_rows(rerun_cover, cover)

    probe_counts = Counter(address for row in cover for address in shared[row.prb_id])
    uncovered = set().union(*shared.values())
    assert probe_counts.keys() == uncovered
    for row in cover:
        assert row.resolvers == len(shared[row.prb_id])
        assert (
            row.sole_resolvers
            == sum(probe_counts[address] == 1 for address in shared[row.prb_id])
            >= 1
        )

    greedy_size = 0
    while uncovered:
        uncovered, greedy_size = (
            min((uncovered - addresses for addresses in shared.values()), key=len),
            greedy_size + 1,
        )
    assert len(cover) <= 1.25 * greedy_size
