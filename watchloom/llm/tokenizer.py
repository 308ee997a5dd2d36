"""Wrappers for pretrained tokenizers: ``tokenizers`` loads ``.json`` files and ``sentencepiece`` loads ``.model``."""

import hashlib
import importlib
import os
import re
from array import array
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from watchloom.llm.arrays import pack, unpack
from watchloom.llm.corpus import broadcast_lazy_singleton
from watchloom.llm.word_cache import WordCache

ID_BYTES = 4

# Sized so that the working set of one call fits in the CPU caches.
TEXT_BYTES_PER_CALL = 1 << 17

# Encodes UTF-8 text as token ids, packed as unsigned 32-bit integers.
Encoder = Callable[[bytes], bytes]

# Varied sample words and ASCII separators, used to check whether a tokenizer ignores whitespace.
_PROBE_WORDS = [
    "It's",
    "a",
    "New",
    "York",
    "12",
    "3.5",
    "...",
    "!?",
    "'",
    "s",
    "Éé",
    "e",
    "\u0301",
    "世界",
    "x",
]
_PROBE_SPACES = [" ", "  ", "\t", "\n", "\n\n", "\x0b", "\x0c", "\r"]


def _pack_ids(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


def _with_latin_fast_path(tokenizer: Any, encode: Encoder) -> Encoder:
    """Wrap ``encode`` with a fast path for Latin-script words with at most one trailing punctuation mark.

    These words go directly to the tokenizer's model. The tokenizer is probed up front for each letter's normalized
    form, and for whether pre-tokenization keeps letters together and splits off punctuation.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            token for token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    normalized_chars = {
        char: "".join(pre_tokenize(char))
        for char in map(chr, range(0x180))
        if char.isalpha()
    }
    letters = {
        char: form
        for char, form in normalized_chars.items()
        if pre_tokenize(f"{char}a{char}") == [f"{form}a{form}"]
    }
    punctuation_ids = {
        mark: encode(mark.encode())
        for mark in ".,;:!?"
        if pre_tokenize(f"a{mark}") == ["a", *pre_tokenize(mark)]
    }
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if not letters or any(
        set(token) <= {*letters, *punctuation_ids} for token in added_tokens
    ):
        return encode
    is_latin_word = re.compile(f"[{''.join(letters)}]+").fullmatch
    translation_table = str.maketrans(letters)
    tokenize = tokenizer.model.tokenize

    def encode_word(word: bytes) -> bytes:
        text = word.decode()
        suffix_ids = punctuation_ids.get(text[-1:])
        if not is_latin_word(stem := text[:-1] if suffix_ids else text):
            return encode(word)
        return _pack_ids(
            [token.id for token in tokenize(stem.translate(translation_table))]
        ) + (suffix_ids or b"")

    return encode_word


def _ignores_whitespace(tokenizer: Any, encode: Encoder) -> bool:
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if tokenizer.pre_tokenizer is None or any(
        token.split() != [token] for token in added_tokens
    ):
        return False
    expected_ids = b"".join(encode(word.encode()) for word in _PROBE_WORDS)
    return all(
        encode(space.join(["", *_PROBE_WORDS, ""]).encode()) == expected_ids
        for space in _PROBE_SPACES
    )


class Tokenizer:
    """Encodes text without truncation, padding or added special tokens such as BOS and EOS.

    ``version`` is a hash of the model and the library version. ``drops_spaces`` is true if whitespace only separates
    words. In that case words are cached and the library encodes only the cache misses, which is many times faster.
    """

    def __init__(self, model: bytes, suffix: str) -> None:
        if suffix not in (".json", ".model"):
            raise ValueError(f"Expected a .json or .model tokenizer, not {suffix!r}")
        package = importlib.import_module(
            "tokenizers" if suffix == ".json" else "sentencepiece"
        )
        self.version = hashlib.sha256(
            package.__version__.encode() + b"\0" + model
        ).hexdigest()
        if suffix == ".model":
            processor = package.SentencePieceProcessor(model_proto=model)
            self.drops_spaces = False
            self._encode_text = lambda text: _pack_ids(processor.encode(text.decode()))
            return

        # Disable the library's parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = package.Tokenizer.from_buffer(model)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(text: bytes) -> bytes:
            return _pack_ids(
                tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[
                    0
                ].ids
            )

        self.drops_spaces = _ignores_whitespace(tokenizer, encode)
        self._encode_text = encode
        self._words = (
            WordCache(_with_latin_fast_path(tokenizer, encode))
            if self.drops_spaces
            else None
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, packed as unsigned 32-bit integers."""
        if not self.drops_spaces:
            return pa.array(
                map(self._encode_text, texts.cast(pa.binary()).to_pylist()), pa.binary()
            )
        words = pc.ascii_split_whitespace(texts)
        ids, offsets = unpack(self._words.encode(words.flatten()), np.uint32)
        return pack(ids, offsets[words.offsets.to_numpy()])


def broadcast_tokenizer(spark: SparkSession, path: str) -> Callable[[], Tokenizer]:
    """Broadcast a local tokenizer file and return a getter that also works in tasks. Executors do not need the file."""
    return broadcast_lazy_singleton(
        spark, Tokenizer, Path(path).read_bytes(), Path(path).suffix
    )
