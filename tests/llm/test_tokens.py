"""Tests for byte-level BPE, token counts and sequence packing against reference tokenizer libraries."""

import random
from array import array
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    to_row_counter,
    make_edge_case_rows,
    generate_text,
    table,
    get_tokenizer_path,
)
from watchloom.llm import bpe, packing
from watchloom.llm.corpus import MemoCache
from watchloom.llm.perfect_hash import PerfectHash
from watchloom.llm.token_counts import count_tokens
from watchloom.llm.tokenizer import broadcast_tokenizer
from watchloom.llm.word_cache import WordCache

RANKS = get_tokenizer_path("byte_bpe_50k.tiktoken")
WORDS = get_tokenizer_path("word_bpe_49k.json")
ASSIGNED_TEXT = st.text(
    st.characters(exclude_categories=["Cs", "Cn"]) | st.sampled_from(" \n\t'stΣe\u0301")
)


def load_reference_encoder(path: str):
    if path.endswith(".tiktoken"):
        ranks = bpe.read_ranks(path)
        return tiktoken.Encoding(
            "", pat_str=bpe.GPT2_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
    if path.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("size", [1, 2, 3, 1000])
def test_perfect_hash_is_minimal_and_finds_only_known_keys(size):
    keys = [str(number).encode() for number in range(size)]
    perfect_hash = PerfectHash(pa.array(keys))
    assert sorted(perfect_hash.key_in_slot) == list(range(size))
    assert list(perfect_hash.find(pa.array([*keys, b"", b"x", b"00"]))) == [
        *range(size),
        -1,
        -1,
        -1,
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_codec_matches_tiktoken_and_round_trips(name):
    codec = bpe.Codec(bpe.read_ranks(get_tokenizer_path(name)))
    reference_encode = load_reference_encoder(get_tokenizer_path(name))

    @settings(max_examples=200, deadline=None, database=None, derandomize=True)
    @given(st.lists(ASSIGNED_TEXT, max_size=4))
    def check(texts):
        ids = codec.encode(pa.array(texts, pa.string()))
        assert ids.to_pylist() == [reference_encode(text) for text in texts]
        assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]

    check()


def test_edge_case_rows_round_trip(spark):
    docs_df = table(spark, make_edge_case_rows())
    reference_encode = load_reference_encoder(RANKS)
    expected = [
        (doc_id, tuple(reference_encode(text or "")), (text or "").encode())
        for doc_id, text in make_edge_case_rows()
    ]
    assert to_row_counter(bpe.round_trip(docs_df, RANKS)) == Counter(expected)
    assert to_row_counter(bpe.decode(bpe.encode(docs_df, RANKS), RANKS)) == Counter(
        row[::2] for row in expected
    )


def test_unknown_ids_decode_to_null(spark):
    rows = [(1, None), (2, [50256]), (3, [-1]), (4, [64, None]), (5, [64, 65])]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id BIGINT, ids ARRAY<INT>"), RANKS
    )
    assert dict(decoded_df.collect()) == {1: None, 2: None, 3: None, 4: None, 5: b"ab"}


def test_memo_cache_respects_size_limits():
    cache = MemoCache(bytes.upper, capacity=8, max_word_bytes=3)
    assert [cache[b"w%d" % number] for number in range(200)] == [
        b"W%d" % number for number in range(200)
    ]
    assert len(cache) <= 8 and b"w0" in cache and b"w199" not in cache


def test_per_word_encoding_matches_full_text_encoding(spark):
    tokenizer = broadcast_tokenizer(spark, WORDS)()
    reference_encode = load_reference_encoder(WORDS)
    assert tokenizer.drops_spaces

    @settings(max_examples=800, deadline=None, database=None, derandomize=True)
    @given(
        ASSIGNED_TEXT
        | st.text(
            st.characters(max_codepoint=0x180, categories=["L"])
            | st.sampled_from(" .,'")
        )
    )
    def check(text):
        assert list(
            array("I", tokenizer.encode(pa.array([text]))[0].as_py())
        ) == reference_encode(text)

    check()


def test_word_cache_handles_slot_collisions_and_shared_prefixes():
    def encode_word(word: bytes) -> bytes:
        encoder_calls.append(word)
        return array("I", list(word[-1::-2])).tobytes()

    encoder_calls = []
    words = [
        b"",
        b"\0",
        b"\0\0",
        b"a" * 15,
        b"a" * 16,
        b"a" * 17,
        b"a" * 16 + b"b",
        b"a" * 15 + b"b",
    ]
    cache = WordCache(encode_word, slot_bits=1)
    for batch in [random.Random(seed).choices(words, k=3) for seed in range(100)]:
        assert cache.encode(pa.array(batch)).to_pylist() == list(
            map(encode_word, batch)
        )
    encoder_calls.clear()
    assert cache.encode(pa.array([b"new"])) == cache.encode(
        pa.array([b"new"])
    ) and encoder_calls == [b"new"]


def test_token_counts_match_reference_when_tokenizers_share_cache(spark, tmp_path):
    rows = [*make_edge_case_rows(), (20, "same words"), (21, " same\n\nwords ")]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"):
        reference_encode = load_reference_encoder(get_tokenizer_path(name))
        expected = [
            (doc_id, len((text or "").encode()), len(reference_encode(text or "")))
            for doc_id, text in rows
        ]
        assert to_row_counter(
            count_tokens(table(spark, rows), get_tokenizer_path(name), str(tmp_path))
        ) == Counter(expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def run_and_count_cache_entries(*texts):
        assert count_tokens(
            table(spark, enumerate(texts)), WORDS, str(tmp_path)
        ).count() == len(texts)
        return spark.read.parquet(str(tmp_path / "token_counts")).count()

    assert run_and_count_cache_entries("a b", "a b", "a\n b ", "c") == 2
    assert run_and_count_cache_entries("c", "a b") == 2
    assert run_and_count_cache_entries("c", "d", "d") == 3


def build_sequences(pieces: list, capacity: int) -> dict[int, bytes]:
    sequences = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert 4 * piece["offset"] == len(sequences[piece["sequence_id"]])
        assert (
            0
            < 4 * piece["length"]
            == len(piece["ids"])
            <= 4 * (capacity - piece["offset"])
        )
        sequences[piece["sequence_id"]] += piece["ids"]
    return sequences


def test_each_token_of_edge_case_rows_is_packed_exactly_once(spark):
    packed_df = packing.pack_documents(
        table(spark, make_edge_case_rows()), WORDS, 1, 256, 2
    )
    encode = load_reference_encoder(WORDS)
    pieces = packed_df.collect()
    documents = [
        (doc_id, [*encode(text or ""), 1]) for doc_id, text in make_edge_case_rows()
    ]
    assert Counter(
        (piece["doc_id"], piece["doc_tokens"], *token)
        for piece in pieces
        for token in enumerate(array("I", piece["ids"]), piece["start"])
    ) == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in documents
        for token in enumerate(ids)
    )
    padded = {
        key: ids + b"\7\0\0\0" * (256 - len(ids) // 4)
        for key, ids in build_sequences(pieces, 256).items()
    }
    assert (
        dict(packing.assemble_sequences(packed_df, 7, 256).drop("offsets").collect())
        == padded
    )


@pytest.mark.parametrize(
    "lengths", [[1100] * 200, random.Random(0).choices(range(1500), k=400)]
)
def test_at_most_one_sequence_exceeds_padding_limit(spark, lengths):
    docs_df = table(
        spark, [(doc_id, "a " * length) for doc_id, length in enumerate(lengths)]
    ).repartition(5)
    sequences = build_sequences(
        packing.pack_documents(docs_df, WORDS, 1, open_windows=8).collect(), 2048
    )
    assert sum(len(ids) // 4 for ids in sequences.values()) == sum(lengths) + len(
        lengths
    )
    assert sum(len(ids) // 4 < 2048 - 16 for ids in sequences.values()) <= 1


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = packing.BestFitPacker(capacity=10, max_open=2, max_padding=10)
    closed_windows = packer.place(
        packing.Piece(size, size, 0, bytes(4 * size)) for size in (5, 7, 2, 6, 4)
    )
    assert [[piece.length for piece in window.pieces] for window in closed_windows] == [
        [7, 2],
        [6, 4],
    ]
    assert [window.free for window in packer.open] == [5]


def test_invalid_utf8_is_encoded_as_replacement_characters(spark):
    # Deliberately append an invalid UTF-8 byte.
    docs_df = spark.sql(
        f"SELECT 1L AS doc_id, '{generate_text(0, 3)}' || string(X'FF') AS text"
    )
    assert (
        bpe.round_trip(docs_df, RANKS).first()["decoded"].decode()
        == generate_text(0, 3) + "\ufffd"
    )
