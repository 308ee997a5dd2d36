"""Brute-force reference implementations of the operators, used as test oracles."""

import itertools
import math
import re
import string
from collections import Counter, defaultdict


def repeated_spans(
    texts: list[str | None], min_bytes: int
) -> list[list[tuple[int, int]]]:
    encoded_docs = [(text or "").encode() for text in texts]
    window_counts = Counter(
        doc[i : i + min_bytes]
        for doc in encoded_docs
        for i in range(len(doc) - min_bytes + 1)
    )
    spans_by_doc = []
    for doc in encoded_docs:
        spans = []
        for i in range(len(doc) - min_bytes + 1):
            if window_counts[doc[i : i + min_bytes]] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= i else i,
                        i + min_bytes,
                    )
                )
        spans_by_doc.append(spans)
    return spans_by_doc


def repeated_passages(
    texts: list[str | None], min_words: int
) -> list[list[tuple[int, int]]]:
    encoded_docs = [(text or "").encode() for text in texts]
    words_by_doc = (
        list(re.finditer(rb"[^\x20\x09-\x0D]+", doc)) for doc in encoded_docs
    )
    windows_by_doc = [
        [
            (first.start(), last.end())
            for first, last in zip(words, words[min_words - 1 :])
        ]
        for words in words_by_doc
    ]
    window_counts = Counter(
        doc[start:end]
        for doc, windows in zip(encoded_docs, windows_by_doc)
        for start, end in windows
    )
    spans_by_doc = []
    for doc, windows in zip(encoded_docs, windows_by_doc):
        spans = []
        for start, end in windows:
            if window_counts[doc[start:end]] > 1:
                spans.append(
                    (spans.pop()[0] if spans and spans[-1][1] >= start else start, end)
                )
        spans_by_doc.append(spans)
    return spans_by_doc


def remove_spans(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    return b"".join(
        data[end:start]
        for (_, end), (start, _) in itertools.pairwise([(0, 0), *spans, (len(data), 0)])
    )


def compute_base_metrics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def find_near_duplicate_clusters(
    texts: list[str | None], threshold: float = 0.8
) -> list[int]:
    """Label each text with the lowest index in its cluster, comparing all pairs that share a shingle."""
    shingle_counts = []
    inverted_index = defaultdict(list)
    for doc_index, text in enumerate(texts):
        raw_words = [word.decode() for word in (text or "").encode().split()]
        words = [word.strip(string.punctuation).lower() or word for word in raw_words]
        shingle_counts.append(
            Counter(
                tuple(words[start : start + 5])
                for start in range(max(1, len(words) - 4))
            )
        )
        for shingle in shingle_counts[-1]:
            inverted_index[shingle].append(doc_index)
    idf = {
        key: 1 + math.log(len(texts) / len(postings)) / math.log(max(len(texts), 2))
        for key, postings in inverted_index.items()
    }
    total_weights = [
        sum(count * idf[shingle] for shingle, count in counts.items())
        for counts in shingle_counts
    ]
    labels = list(range(len(texts)))
    for i, counts in enumerate(shingle_counts):
        overlaps = Counter()
        for shingle, count in counts.items():
            for j in itertools.takewhile(lambda j: j < i, inverted_index[shingle]):
                overlaps[j] += min(count, shingle_counts[j][shingle]) * idf[shingle]
        for j, overlap in overlaps.items():
            if labels[i] != labels[j] and overlap >= (threshold - 1e-7) * (
                total_weights[i] + total_weights[j] - overlap
            ):
                min_label, max_label = sorted([labels[i], labels[j]])
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return labels
