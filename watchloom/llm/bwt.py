"""Burrows-Wheeler transforms (BWTs) of string collections, merged by iterative interleave refinement.

The merge follows Holt and McMillan (2014). As in the Gap algorithm of Egidi and Manzini (2017), the pass that separates
two adjacent suffixes gives their longest common prefix (LCP), and blocks that cannot change are skipped.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from watchloom.llm.arrays import offsets_of, ranges, run_starts, unpack

# Two ranks and a position must fit into one 64-bit sort key.
_BITS = 21
_END = 0

# Number of 9-bit symbols that fit into one 64-bit integer.
_INITIAL_DEPTH = 7


class BurrowsWheelerTransform(NamedTuple):
    """BWT and suffix array of a shard: the preceding symbol and start position of each suffix, in sorted order."""

    symbols: np.ndarray
    positions: np.ndarray


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a 9-bit symbol sequence by prefix doubling. Each pass re-sorts only tied suffixes."""
    size = len(symbols)
    if size >= 1 << _BITS:
        raise ValueError(f"A shard must have fewer than {1 << _BITS} symbols")
    padded, depth = np.pad(symbols.astype(np.int64) + 1, (0, 3)), 4
    keys = sum(padded[i : i + size] << 9 * (3 - i) for i in range(depth))
    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int64)
    rows = positions = np.arange(size)
    while len(rows):
        sorted_keys = np.sort(keys << _BITS | positions)
        suffix_array[rows] = positions = sorted_keys & ((1 << _BITS) - 1)
        is_run_start = run_starts(sorted_keys >> _BITS)
        rank[positions] = np.maximum.accumulate(rows * is_run_start) + 1
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        rows, positions = rows[tied], positions[tied]
        keys = rank[positions] << _BITS | rank.take(positions + depth, mode="clip")
        depth *= 2
    return suffix_array


def transform(text: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of concatenated strings, each terminated by the ``_END`` sentinel."""
    positions = build_suffix_array(text)
    return BurrowsWheelerTransform(text[positions - 1], positions)


def _initial_interleave(
    first_symbols: np.ndarray, inverse_lf: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run :func:`merge` to a ``depth`` that fits one integer key. Shards are presorted, so the stable sort only merges."""
    keys = np.zeros(len(first_symbols), np.int64)
    symbol = first_symbols
    for _ in range(depth):
        keys = keys << 9 | symbol
        symbol = symbol.take(inverse_lf) * (first_symbols != _END)
    rows = np.argsort(keys, kind="stable")
    keys = keys.take(rows)
    lcp = np.zeros(len(rows), np.int32)
    diff_bits = keys[1:] ^ keys[:-1]
    for shift in range(0, 9 * depth, 9):
        lcp[1:] += (diff_bits < 1 << shift) & (keys[1:] & 511 << shift != _END)
    return rows, lcp


def _positions_relative_to_largest(
    sizes: np.ndarray, is_first_part: np.ndarray
) -> np.ndarray:
    """Label the parts of consecutive blocks: 0 for each block's largest part, -1 before it and 1 after it."""
    indices = np.arange(len(sizes))
    largest_indices = (
        np.maximum.reduceat(sizes << 32 | indices, np.flatnonzero(is_first_part))
        & 0xFFFFFFFF
    )
    return np.sign(indices - largest_indices.take(np.cumsum(is_first_part) - 1))


def merge(bwts: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several BWTs, ordered by the first ``depth`` symbols of their suffixes.

    Only the BWT symbols are used, and rows are indexed globally across all inputs. Returns the row indices in merged
    order and the LCP array, capped at ``depth``. Common prefixes never include the end sentinel.

    After pass ``h``, the interleave consists of blocks of suffixes that share ``h`` symbols. Applying the LF mapping,
    stably sorted by the preceding symbol, gives the order by ``h + 1`` symbols. Only the parts of a newly split block
    can split another block, and one of those parts can be skipped: its rows are the remainder between the rows that
    move to either side. This avoids any extra cost on periodic text.
    """
    symbols = np.concatenate(bwts)
    shard_offsets = offsets_of([len(shard) for shard in bwts])
    inverse_lf = np.concatenate(
        [
            np.argsort(shard, kind="stable") + offset
            for shard, offset in zip(bwts, shard_offsets)
        ]
    )
    lf_mapping, row_to_block, block_starts, block_sizes = np.empty(
        (4, len(symbols)), np.int64
    )
    lf_mapping[inverse_lf] = np.arange(len(symbols))

    initial_depth = min(depth, _INITIAL_DEPTH)
    rows, lcp = _initial_interleave(symbols.take(inverse_lf), inverse_lf, initial_depth)
    part_starts = np.flatnonzero(lcp < initial_depth)
    lcp[lcp == initial_depth] = depth
    num_blocks = len(part_starts)
    sizes = np.diff(part_starts, append=len(rows))
    block_starts[:num_blocks], block_sizes[:num_blocks] = part_starts, sizes
    row_to_block[rows] = part_ids = np.repeat(np.arange(num_blocks), sizes)
    sides = _positions_relative_to_largest(
        sizes, (lcp[part_starts] < initial_depth - 1) | (part_starts == 0)
    )

    for prefix_length in range(initial_depth, depth):
        prev_symbols = symbols.take(rows) * (sides != 0).take(part_ids)
        if not len(
            order := np.argsort(prev_symbols, kind="stable")[
                len(rows) - np.count_nonzero(prev_symbols) :
            ]
        ):
            break
        rows = lf_mapping.take(rows.take(order))
        part_ids = part_ids.take(order)
        block_ids = row_to_block.take(rows)
        is_part_start = run_starts(block_ids) | run_starts(part_ids)
        part_starts = np.flatnonzero(is_part_start)
        block_ids = block_ids.take(part_starts)
        sides = sides.take(part_ids.take(part_starts))
        part_ids = np.cumsum(is_part_start) - 1
        sizes = np.bincount(part_ids)
        is_first_part = run_starts(block_ids)

        first_parts = np.flatnonzero(is_first_part)
        parents = np.cumsum(is_first_part) - 1
        split_blocks = block_ids.take(first_parts)
        old_starts = block_starts.take(split_blocks)
        remainders = block_sizes.take(split_blocks) - np.add.reduceat(
            sizes, first_parts
        )
        new_starts = (
            (old_starts - part_starts.take(first_parts)).take(parents)
            + part_starts
            + remainders.take(parents) * (sides > 0)
        )
        block_starts[split_blocks], block_sizes[split_blocks] = (
            old_starts + np.add.reduceat(sizes * (sides < 0), first_parts),
            remainders,
        )
        boundaries = np.concatenate(
            [new_starts, block_starts.take(split_blocks[remainders > 0])]
        )
        lcp[boundaries] = np.minimum(lcp.take(boundaries), prefix_length)

        # The remainder keeps the original block id. If there is no remainder, the largest part keeps it.
        sides = np.where(
            remainders.take(parents) > 0,
            sides,
            _positions_relative_to_largest(sizes, is_first_part),
        )
        block_ids = np.where(
            sides == 0, block_ids, num_blocks + np.cumsum(sides != 0) - 1
        )
        num_blocks += np.count_nonzero(sides)
        block_starts[block_ids], block_sizes[block_ids], row_to_block[rows] = (
            new_starts,
            sizes,
            block_ids.take(part_ids),
        )
    return np.argsort(block_starts.take(row_to_block), kind="stable"), lcp


def repeated_windows(
    strings: pa.Array, copies: np.ndarray, length: int, shard_symbols: int = 1 << 16
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``(string index, start, end)`` byte range covered by each run of repeated ``length``-byte windows.

    A window is repeated if it occurs at least twice, with each string weighted by its count in ``copies``.
    """
    num_shards = min(len(strings), max(2, strings.nbytes // shard_symbols))
    # Round-robin sharding separates similar adjacent strings, whose long ties slow a shard's sort but not the merge.
    string_order = np.argsort(np.arange(len(strings)) % num_shards, kind="stable")
    data, offsets = unpack(strings.take(string_order))
    text = np.insert(data.astype(np.uint16) + 1, offsets[1:], _END)
    lengths = np.diff(offsets)
    starts = offsets + np.arange(len(offsets))
    shard_offsets = starts[np.flatnonzero(run_starts(string_order % num_shards))]
    bwts = [transform(shard) for shard in np.split(text, shard_offsets[1:])]

    interleave, lcp = merge([shard.symbols for shard in bwts], length)
    positions = np.concatenate(
        [shard.positions + offset for shard, offset in zip(bwts, shard_offsets)]
    )[interleave]
    interval_ids = np.empty(len(text), np.int64)
    interval_ids[positions] = np.cumsum(lcp < length)
    occurrences = np.bincount(
        interval_ids, np.repeat(copies[string_order], lengths + 1)
    )

    window_starts = ranges(starts[:-1], np.maximum(lengths - length + 1, 0))
    window_starts = window_starts[occurrences[interval_ids[window_starts]] > 1]
    is_run_start = run_starts(window_starts - np.arange(len(window_starts)))
    first = window_starts[is_run_start]
    last = window_starts[np.roll(is_run_start, -1)]
    string_indices = np.searchsorted(starts, first, "right") - 1
    return (
        string_order[string_indices],
        first - starts[string_indices],
        last - starts[string_indices] + length,
    )
