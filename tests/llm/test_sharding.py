"""Tests for virtual-slot sharding and the versioned slot map."""

import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    assert_no_python_udfs,
    to_row_counter,
    make_edge_case_rows,
    table,
)
from watchloom.llm.sharding import assign_shards, balance_slots

ROWS = [
    (number, "copy" if number % 3 == 0 else "x" * (number % 500))
    for number in range(6000)
]


def get_shard_sizes(assignments: list) -> list[int]:
    """Return each shard's size in bytes, asserting that its positions are contiguous."""
    shards = defaultdict(list)
    for row in assignments:
        shards[row["shard"]].append(row)
    assert all(
        sorted(row["position"] for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return [sum(row["size"] for row in shards[shard]) for shard in range(len(shards))]


def test_assigns_position_to_every_edge_case_row(spark, capsys):
    sharded_df = assign_shards(table(spark, make_edge_case_rows()), 3)
    encoded_rows = [
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()
    ]
    expected = Counter(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded_rows
    )
    assert to_row_counter(sharded_df, "doc_id", "size", "checksum") == expected
    assert len(get_shard_sizes(sharded_df.collect())) == 3
    assert_no_python_udfs(sharded_df, capsys)


def test_slot_map_is_updated_and_versioned_only_when_needed(spark, tmp_path):
    def run_sharding(rows, num_shards, **options):
        assignments = assign_shards(
            table(spark, rows), num_shards, str(tmp_path), **options
        ).collect()
        return (
            {row["doc_id"]: row["shard"] for row in assignments},
            get_shard_sizes(assignments),
            len(list(tmp_path.glob("slot_map/*"))),
        )

    initial, sizes, versions = run_sharding(ROWS, 16)
    assert len(sizes) == 16 and max(sizes) < 1.011 * min(sizes) and versions == 1
    assert run_sharding(ROWS[::-1], 16) == (initial, sizes, 1)

    resharded, sizes, versions = run_sharding(ROWS, 17)
    assert len(sizes) == 17 and max(sizes) < 1.011 * min(sizes) and versions == 2
    assert (
        sum(resharded[doc_id] != initial[doc_id] for doc_id in initial) < len(ROWS) / 12
    )

    skewed_rows = [
        (doc_id, text * (3 if resharded[doc_id] == 0 else 1)) for doc_id, text in ROWS
    ]
    assert run_sharding(skewed_rows, 17, rebalance=False)[::2] == (resharded, 2)
    _, sizes, versions = run_sharding(skewed_rows, 17)
    assert max(sizes) < 1.011 * min(sizes) and versions == 3
    with pytest.raises(ValueError, match="cannot change"):
        run_sharding(ROWS, 17, virtual_slots=1024)


def test_removing_shard_reassigns_only_its_slots():
    assert balance_slots([5, 5, 3, 3], 2, current=[0, 1, 2, 2]) == [0, 1, 0, 1]
