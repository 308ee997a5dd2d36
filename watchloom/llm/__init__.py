"""Corpus preprocessing for LLM training: extraction, filtering, deduplication, tokenisation and sequence packing.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Annotation operators return ``doc_id`` and their
output columns, one row per input row; operators that filter or transform documents preserve the input columns. In
both cases, extra input columns never collide with an operator's own columns, regardless of name. Null text is treated
as empty, and empty input produces an empty result.
"""
