"""Sharding with fixed virtual slots, using only built-in DataFrame operations.

A record's ID always hashes to the same virtual slot. A small, versioned map assigns slots to shards, so rebalancing
or changing the number of shards updates a few entries and moves only the records in those slots.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchloom.llm.corpus import store, text_or_empty
from watchloom.sources.store import OutputFolder
from watchloom.sources.versions import VersionStore

VIRTUAL_SLOTS = 4096


def balance_slots(
    sizes: Sequence[int],
    shards: int,
    current: Sequence[int] = (),
    tolerance: float = 0.01,
) -> list[int]:
    """Return the shard for each slot, balancing by slot size with few changes to the ``current`` map.

    Unassigned slots go to the least loaded shard, largest first. Slots then move to the least loaded shard as long as
    doing so narrows a gap of more than ``tolerance`` times the mean load. Ties go to the lowest index.
    """
    slots_by_shard = [set() for _ in range(shards)]
    loads = [0] * shards

    def least_loaded_shard() -> int:
        return min(range(shards), key=loads.__getitem__)

    def assign_slot(slot: int, shard: int) -> None:
        slots_by_shard[shard].add(slot)
        loads[shard] += sizes[slot]

    def try_move_slot() -> bool:
        target = least_loaded_shard()
        for source in sorted(range(shards), key=lambda shard: -loads[shard]):
            gap = loads[source] - loads[target]
            if gap <= tolerance * sum(loads) / shards:
                break
            if candidates := [
                slot for slot in slots_by_shard[source] if 0 < sizes[slot] < gap
            ]:
                slot = min(
                    candidates, key=lambda slot: (abs(2 * sizes[slot] - gap), slot)
                )
                slots_by_shard[source].remove(slot)
                loads[source] -= sizes[slot]
                assign_slot(slot, target)
                return True
        return False

    valid_assignments = {
        slot: shard for slot, shard in enumerate(current) if shard < shards
    }
    for slot, shard in valid_assignments.items():
        assign_slot(slot, shard)
    for slot in sorted(
        set(range(len(sizes))) - valid_assignments.keys(),
        key=lambda slot: (-sizes[slot], slot),
    ):
        assign_slot(slot, least_loaded_shard() if sizes[slot] else slot % shards)
    while try_move_slot():
        pass
    slot_map = {
        slot: shard for shard, slots in enumerate(slots_by_shard) for slot in slots
    }
    return [slot_map[slot] for slot in range(len(sizes))]


def _update_slot_map(
    versions: VersionStore, sizes: list[int], shards: int, rebalance: bool
) -> list[int]:
    """Return the up-to-date slot map, publishing a new version if it changed."""
    version = versions.current()
    manifest = (
        {"shards": None, "shard_of_slot": []}
        if version is None
        else versions.manifest(version)
    )
    if version is not None and len(manifest["shard_of_slot"]) != len(sizes):
        raise ValueError(
            f"The stored map has {len(manifest['shard_of_slot'])} virtual slots, which cannot change"
        )
    if manifest["shards"] == shards and not rebalance:
        return manifest["shard_of_slot"]
    slot_map = balance_slots(sizes, shards, manifest["shard_of_slot"])
    if (shards, slot_map) != (manifest["shards"], manifest["shard_of_slot"]):
        versions.publish(
            versions.next(),
            {"shards": shards, "shard_of_slot": slot_map, "bytes_of_slot": sizes},
        )
    return slot_map


def _lookup_by_slot(values: list[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "ARRAY<BIGINT>")[
        F.col("virtual_slot")
    ]


def assign_shards(
    docs: DataFrame,
    shards: int,
    map_dir: str | None = None,
    rebalance: bool = True,
    virtual_slots: int = VIRTUAL_SLOTS,
) -> DataFrame:
    """Return ``(doc_id, size, checksum, virtual_slot, shard, position)`` for every row, balancing shards by bytes.

    ``size`` is the text's UTF-8 length plus one for a separator, and ``checksum`` is its CRC-32. Null text is treated
    as empty. ``position`` is the zero-based index within the shard, ordered by virtual slot, ID and checksum. Rows with
    duplicate or null IDs share a slot but get distinct positions. Only per-slot totals are collected to the driver.

    The slot map is stored under ``map_dir``, which defaults to a new shared folder. If ``rebalance`` is false, a stored
    map with the same number of shards is reused unchanged.
    """
    if not 0 < shards <= virtual_slots:
        raise ValueError(f"There must be between 1 and {virtual_slots} shards")
    records = store(
        docs.select(
            "doc_id",
            (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
            F.crc32(text_or_empty().cast("binary")).alias("checksum"),
            F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(virtual_slots))
            .cast("int")
            .alias("virtual_slot"),
        )
    )
    sizes = [0] * virtual_slots
    counts = [0] * virtual_slots
    for slot, size, count in (
        records.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()
    ):
        sizes[slot], counts[slot] = size, count
    slot_map = _update_slot_map(
        VersionStore(OutputFolder(docs.sparkSession, map_dir), "slot_map"),
        sizes,
        shards,
        rebalance,
    )

    shard_counts, slot_offsets = [0] * shards, []
    for shard, count in zip(slot_map, counts):
        slot_offsets.append(shard_counts[shard])
        shard_counts[shard] += count
    index_in_slot = (
        F.row_number().over(
            Window.partitionBy("virtual_slot").orderBy("doc_id", "checksum", "size")
        )
        - 1
    )
    shard_cols = {
        "shard": _lookup_by_slot(slot_map).cast("int"),
        "position": _lookup_by_slot(slot_offsets) + index_in_slot,
    }
    return records.withColumns(shard_cols)
