"""A fixed-size cache of token ids per word, with vectorized lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from watchloom.llm.arrays import offsets_of, pack, unpack

_KEY_BYTES = 16
_MAX_IDS = 8
_NO_ID = 0xFFFFFFFF

# Masks, indexed by word length, that pad a word to the key size with 0xFF, a byte that never occurs in UTF-8.
_PADDING = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)


class WordCache:
    """A direct-mapped cache whose 48-byte slots each hold a word and its token ids.

    Words that do not fit in a slot are always re-encoded. This avoids a dict, which at a million words would incur
    several CPU cache misses per lookup.
    """

    def __init__(
        self, encode_word: Callable[[bytes], bytes], slot_bits: int = 21
    ) -> None:
        self.encode_word = encode_word
        self.slot_bits = slot_bits
        self.table = None

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the packed 32-bit token ids of each UTF-8 word."""
        if self.table is None:
            self.table = np.full(
                (1 << self.slot_bits, _KEY_BYTES + 4 * _MAX_IDS), 0xFF, np.uint8
            ).view(np.uint64)
        data, offsets = unpack(words)
        lengths = np.diff(offsets)
        byte_windows = np.ndarray(
            len(data) + 1, f"V{_KEY_BYTES}", np.pad(data, (0, _KEY_BYTES)), strides=(1,)
        )
        keys = byte_windows[offsets[:-1]].view(np.uint64).reshape(
            -1, 2
        ) | _PADDING.take(lengths, 0, mode="clip")
        hashes = keys[:, 0] * 0x9E3779B97F4A7C15 ^ keys[:, 1] * 0xBF58476D1CE4E5B9
        slots = (hashes >> 64 - self.slot_bits).view(np.int64)

        entries = self.table.take(slots, axis=0)
        is_miss = (
            (entries[:, 0] != keys[:, 0])
            | (entries[:, 1] != keys[:, 1])
            | (lengths > _KEY_BYTES)
        )
        misses = words.filter(is_miss).cast(pa.binary()).dictionary_encode()
        encoded = pa.array(
            map(self.encode_word, misses.dictionary.to_numpy(zero_copy_only=False)),
            pa.binary(),
        )
        encoded = encoded.take(misses.indices)
        self._remember(slots[is_miss], keys[is_miss], lengths[is_miss], encoded)

        ids = np.ascontiguousarray(entries[:, 2:]).view(np.uint32)
        is_id = ids != _NO_ID
        counts = np.bitwise_count(is_id.view(np.uint64)).ravel()
        return pc.replace_with_mask(
            pack(ids.compress(is_id.ravel()), offsets_of(counts)), is_miss, encoded
        )

    def _remember(
        self,
        slots: np.ndarray,
        keys: np.ndarray,
        lengths: np.ndarray,
        encoded: pa.Array,
    ) -> None:
        counts = pc.binary_length(encoded).to_numpy() // 4
        is_cacheable = (lengths <= _KEY_BYTES) & (counts <= _MAX_IDS)
        ids = np.full((is_cacheable.sum(), _MAX_IDS), _NO_ID, np.uint32)
        ids[np.arange(_MAX_IDS) < counts[is_cacheable, None]] = unpack(
            encoded.filter(is_cacheable), np.uint32
        )[0]
        self.table[slots[is_cacheable]] = np.hstack(
            [keys[is_cacheable], ids.view(np.uint64)]
        )
