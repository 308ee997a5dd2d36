"""Quality filtering based on distribution divergence, using only built-in DataFrame operations.

Prose in a given language has a stable distribution of character classes and common words. All-caps text, symbol-heavy
text, tables and keyword lists deviate from it. Both reference histograms are fitted per language, and a document is
rejected if its Jensen-Shannon distance to the reference is too large. Short texts have noisy histograms, so each test
has a minimum length, and its threshold is raised by the expected sampling noise. Scoring requires no shuffle.

With one bin per word, that noise can exceed the distance of a text with no common words. The common words are therefore
also pooled into one low-noise bin, whose threshold is a fraction of the maximum possible divergence from the reference.
"""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchloom.functions.columns import evaluate_once, is_true
from watchloom.llm.corpus import let, row_key_columns, temporary_store, text_or_empty
from watchloom.operators.groups import top_n_per_group

MAX_LANGUAGES = 1000

# Maximum number of 64-bit rows in the Bloom filter for duplicate candidates. Its size never affects the result.
_FILTER_SLOTS = 1 << 18

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_PLAIN_TEXT_PATTERN = r"[a-z \p{Ll}\p{Lo}\p{Lm}\p{M}]+"
# Named character classes. Spaces, plain (lowercase or caseless) letters and all other characters form three more bins.
_CHAR_CLASSES = {
    "breaks": r"\x09-\x0D",
    "capitals": r"\p{Lu}\p{Lt}",
    "digits": r"\p{N}",
    "punctuation": r""".,;:!?¡¿'"()\-‘’“”«»、。，""",
}

_REFERENCES_TYPE = "ARRAY<STRUCT<lang: STRING, classes: ARRAY<DOUBLE>, words: ARRAY<STRING>, shares: ARRAY<DOUBLE>>>"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules, the divergence tests and reference fitting.

    ``max_word_shortfall`` is a fraction of the divergence of a text with no common words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.18
    class_test_min_chars: int = 200
    max_word_distance: float = 0.3
    word_test_min_words: int = 100
    common_words: int = 32
    reference_min_docs: int = 5
    max_word_shortfall: float = 0.5


@dataclass(frozen=True)
class LanguageReference:
    """A language's distributions over character classes and over its common ``words``, with other words in a last bin."""

    lang: str
    classes: list[float]
    words: list[str]
    shares: list[float]


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _count_char_classes(text: Column, special_chars: Column) -> Column:
    """Count the characters in each of ``_CHAR_CLASSES``, followed by spaces, plain letters and all others.

    ``special_chars`` is the text without spaces and plain letters. It is short, so the per-class regex scans are cheap.
    """
    class_counts = F.array(
        *(
            F.length(F.regexp_replace(special_chars, f"[^{chars}]+", ""))
            for chars in _CHAR_CLASSES.values()
        )
    )
    n_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
    plain_counts = let(
        n_spaces,
        lambda n_spaces: F.array(
            n_spaces, F.length(text) - F.length(special_chars) - n_spaces
        ),
    )
    return let(
        class_counts,
        lambda counts: F.concat(
            counts, plain_counts, F.array(F.length(special_chars) - _array_sum(counts))
        ),
    )


def _extract_special_chars(text: Column) -> Column:
    return F.regexp_replace(text, _PLAIN_TEXT_PATTERN, "")


def js_distance(counts: Column, total: Column, reference_probs: Column) -> Column:
    """Compute the base-2 Jensen-Shannon distance (0 to 1) between a histogram and a reference distribution."""

    def divergence_term(p: Column, q: Column) -> Column:
        return (
            sum(
                F.when(prob > 0, prob * F.log2(2 * prob / (p + q))).otherwise(0.0)
                for prob in (p, q)
            )
            / 2
        )

    terms = F.zip_with(
        counts,
        reference_probs,
        lambda count, prob: divergence_term(count / total, prob),
    )
    return F.when(
        (total > 0) & reference_probs.isNotNull(),
        F.sqrt(F.greatest(_array_sum(terms), F.lit(0.0))),
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose ``key`` is not unique. Sorting the values must also order them by ``key``."""

    def filter_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda value, i: key(value).isin(
                [key(F.get(ordered, i + offset)) for offset in (-1, 1)]
            ),
        )

    return let(F.sort_array(values), filter_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting integers that pack each trigram's hash (high bits) and position (low bits) finds the few candidates.
    Sorting those by their words then rules out hash collisions.
    """

    def trigram_at(pos: Column) -> list[Column]:
        return [F.get(words, pos + offset) for offset in range(3)]

    def encode_trigram(_: Column, pos: Column) -> Column:
        return F.shiftleft(F.xxhash64(*trigram_at(pos)), 32).bitwiseOR(pos)

    def decode_trigram(code: Column) -> Column:
        pos = code.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *trigram_at(pos)).alias("words"), pos.alias("at")
        )

    codes = F.transform(F.slice(words, 3, F.size(words)), encode_trigram)
    candidates = _filter_duplicates_by_key(codes, lambda code: F.shiftright(code, 32))
    repeated = _filter_duplicates_by_key(
        F.transform(candidates, decode_trigram), lambda trigram: trigram["words"]
    )
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(repeated["at"], lambda pos: F.array(pos, pos + 1, pos + 2))
            )
        )
    )


def _count_common_words(
    known_words: Column, n_words: Column, common_words: Column
) -> Column:
    """Count each of ``common_words`` in a text's ``known_words``, then append the count of all other words."""
    counts = F.transform(
        common_words,
        lambda word: F.size(known_words) - F.size(F.array_remove(known_words, word)),
    )
    return let(
        counts, lambda counts: F.concat(counts, F.array(n_words - _array_sum(counts)))
    )


def _common_word_shortfall(
    n_other: Column, n_words: Column, other_prob: Column
) -> Column:
    """Compute the ``distance`` with all common words pooled into one bin, and its upper bound, ``largest``.

    ``distance`` is null unless the text has a lower proportion of common words than the reference.
    """
    counts = F.array(n_words - n_other, n_other)
    probs = F.array(1 - other_prob, other_prob)
    distance = F.when(
        n_other > other_prob * n_words, js_distance(counts, n_words, probs)
    )
    return F.struct(
        distance.alias("distance"),
        js_distance(F.lit([0, 1]), F.lit(1), probs).alias("largest"),
    )


def _deduplicate_texts(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return the distinct ``(lang, text)`` pairs, given the ``text_hash`` of all ``duplicates``.

    A row that misses a Bloom filter of those hashes is unique, so only the remaining rows are shuffled.
    """
    slot = F.pmod(F.shiftright("text_hash", 6), F.lit(_FILTER_SLOTS))
    bit = F.expr("shiftleft(1L, int(text_hash & 63))")
    bloom_filter = duplicates.groupBy(slot.alias("slot")).agg(
        F.bit_or(bit).alias("bits")
    )
    rows = docs.withColumn("slot", slot).join(F.broadcast(bloom_filter), "slot", "left")
    is_candidate = is_true(F.col("bits").bitwiseAND(bit) != 0)
    candidates = rows.filter(is_candidate).select("lang", "text")
    return (
        rows.filter(~is_candidate).select("lang", "text").union(candidates.distinct())
    )


def fit_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> list[LanguageReference]:
    """Fit a reference for each ``lang`` with enough distinct texts of the minimum length, most frequent first.

    Character class proportions are medians over distinct texts, so they are robust to outliers. Common words are the
    most frequent alphabetic words across all distinct texts, so duplicates cannot skew the reference.
    """
    text = text_or_empty()
    lang = F.col("lang").cast("string").alias("lang")
    docs = docs.select(*row_key_columns(), lang, text.alias("text")).filter(
        "lang IS NOT NULL"
    )
    counts = let(
        _extract_special_chars(text),
        lambda special_chars: _count_char_classes(text, special_chars),
    ).alias("counts")
    profiles = docs.select("text_hash", "lang", F.length(text).alias("n_chars"), counts)
    # Round to thousandths to bound the aggregation state of the exact medians.
    medians = (
        F.median(F.round(1000 * F.col("counts")[i] / F.col("n_chars")))
        for i in range(len(_CHAR_CLASSES) + 3)
    )

    with temporary_store(docs.sparkSession) as materialize:
        texts = materialize(
            profiles.groupBy("lang", "text_hash", "n_chars", "counts").agg(
                F.count("*").alias("copies")
            )
        )
        languages = (
            texts.filter(F.col("n_chars") >= max(rules.class_test_min_chars, 1))
            .groupBy("lang")
            .agg(F.count("*").alias("texts"), F.array(*medians).alias("medians"))
            .filter(F.col("texts") >= rules.reference_min_docs)
            .take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"The lang column has more than {MAX_LANGUAGES} frequent values"
            )
        eligible_docs = docs.filter(
            F.col("lang").isin([row["lang"] for row in languages])
        )
        frequencies = (
            _deduplicate_texts(eligible_docs, texts.filter("copies > 1"))
            .select("lang", F.explode_outer(_words(text)).alias("word"))
            .groupBy("lang", "word")
            .agg(F.count("word").alias("uses"))
        )
        order = [F.col("word").rlike(r"^[\p{L}\p{M}]+$").desc(), F.desc("uses"), "word"]
        top_words = top_n_per_group(
            frequencies, ["lang"], order, rules.common_words
        ).groupBy("lang")
        word_lists = top_words.agg(
            F.sort_array(F.collect_list(F.struct("rank", "word", "uses"))).alias(
                "common"
            )
        )
        word_stats = {
            row["lang"]: row
            for row in word_lists.join(
                frequencies.groupBy("lang").sum("uses"), "lang"
            ).collect()
        }

    references = []
    for language, _, class_medians in sorted(
        languages, key=lambda row: (-row["texts"], row["lang"])
    ):
        _, ranked_words, n_words = word_stats[language]
        word_counts = {word: count for _, word, count in ranked_words if count}
        word_probs = _to_proportions(
            [*word_counts.values(), n_words - sum(word_counts.values())]
        )
        references.append(
            LanguageReference(
                language, _to_proportions(class_medians), list(word_counts), word_probs
            )
        )
    return references


def _to_proportions(values: list[float]) -> list[float]:
    return [value / (sum(values) or 1) for value in values]


def _closest_reference(
    references: list[LanguageReference], known_words: Column
) -> Column:
    """Select the reference whose common words overlap most with the text, with a bonus for the row's own ``lang``."""
    candidates = F.from_json(
        F.lit(json.dumps([asdict(reference) for reference in references])),
        _REFERENCES_TYPE,
    )

    def score(words: Column, reference: Column) -> Column:
        lang_bonus = F.when(
            reference["lang"] == F.col("lang").cast("string"), 4.5
        ).otherwise(0)
        return F.size(F.array_intersect(words, reference["words"])) + lang_bonus

    scores = let(
        F.array_distinct(known_words),
        lambda words: F.transform(
            candidates, lambda reference: score(words, reference)
        ),
    )
    return let(
        scores,
        lambda scores: F.get(
            candidates, F.array_position(scores, F.array_max(scores)).cast("int") - 1
        ),
    )


def _compute_quality_metrics(references: list[LanguageReference]) -> Column:
    """Build a struct of all the metrics used by the quality rules."""
    text = text_or_empty()
    vocabulary = sorted({word for reference in references for word in reference.words})

    def build_metrics(
        words: Column,
        special_chars: Column,
        class_counts: Column,
        known_words: Column,
        reference: Column,
    ) -> Column:
        n_chars = _array_sum(class_counts)
        n_words = F.size(words)
        counts = {
            "n_chars": n_chars,
            "n_words": n_words,
            "word_chars": n_chars
            - class_counts[list(_CHAR_CLASSES).index("breaks")]
            - class_counts[len(_CHAR_CLASSES)],
            "n_symbols": F.regexp_count(special_chars, F.lit(_SYMBOL)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }

        def build_word_metrics(word_counts: Column) -> Column:
            n_other, other_prob = (
                F.element_at(bins, -1) for bins in (word_counts, reference["shares"])
            )
            distance = js_distance(word_counts, n_words, reference["shares"])
            return F.struct(
                distance.alias("distance"),
                _common_word_shortfall(n_other, n_words, other_prob).alias("shortfall"),
            )

        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            reference["lang"].alias("reference"),
            js_distance(class_counts, n_chars, reference["classes"]).alias(
                "class_distance"
            ),
            let(
                _count_common_words(known_words, n_words, reference["words"]),
                build_word_metrics,
            ).alias("words"),
        )

    def score_text(words: Column, special_chars: Column) -> Column:
        def compare_to_reference(class_counts: Column, known_words: Column) -> Column:
            closest = _closest_reference(references, known_words)
            return let(
                closest,
                lambda reference: build_metrics(
                    words, special_chars, class_counts, known_words, reference
                ),
            )

        known_words = F.filter(words, lambda word: word.isin(vocabulary))
        return let(
            _count_char_classes(text, special_chars),
            lambda counts: let(
                known_words, lambda known: compare_to_reference(counts, known)
            ),
        )

    return let(
        _words(text),
        lambda words: let(
            _extract_special_chars(text),
            lambda special_chars: score_text(words, special_chars),
        ),
    )


def _apply_quality_rules(
    docs: DataFrame,
    passthrough_col: Column,
    rules: QualityRules,
    references: list[LanguageReference] | None,
) -> DataFrame:
    references = fit_references(docs, rules) if references is None else references

    def diverges(
        distance_col: str,
        threshold: Column | float,
        size_col: str,
        min_size: int,
        n_bins: int,
    ) -> Column:
        # A sample of size n from the reference itself has a divergence (squared distance) below n_bins / (2 n).
        noise = F.try_divide(F.lit(n_bins / 2), F.col(size_col))
        return is_true(
            (F.col(size_col) >= min_size)
            & (F.col(distance_col) ** 2 > threshold**2 + noise)
        )

    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | is_repetitive
    class_failed = diverges(
        "class_distance",
        rules.max_class_distance,
        "n_chars",
        rules.class_test_min_chars,
        len(_CHAR_CLASSES),
    )
    word_failed = diverges(
        "word_distance",
        rules.max_word_distance,
        "n_words",
        rules.word_test_min_words,
        rules.common_words,
    )
    shortfall_threshold = rules.max_word_shortfall**0.5 * F.col(
        "words.shortfall.largest"
    )
    shortfall_failed = diverges(
        "words.shortfall.distance",
        shortfall_threshold,
        "n_words",
        rules.word_test_min_words,
        2,
    )
    metrics = docs.select(
        passthrough_col,
        evaluate_once(_compute_quality_metrics(references)).alias("measures"),
    )
    metrics = metrics.select(metrics.columns[0], "measures.*").withColumn(
        "word_distance", F.col("words.distance")
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~(base_failed | class_failed | word_failed | shortfall_failed),
    }
    return metrics.withColumns(flags).drop("words")


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: list[LanguageReference] | None = None,
) -> DataFrame:
    """Return quality metrics and a ``kept`` flag for every ``(doc_id, text, lang)`` row, including duplicates.

    Words are delimited by ASCII whitespace. A row is ``base_failed`` if it has too few words (a null text has none)
    or too many in repeated trigrams. Otherwise it is kept unless ``class_distance`` or ``word_distance`` to its
    ``reference`` is too large, or it has far too few of the reference's common words.

    ``references`` are fitted on ``docs`` unless provided. A row whose ``lang`` is null, rare or clearly wrong is
    compared with the reference that best matches its words; ties go to the most frequent language. If there are no
    references, the distances are null and only the base rules apply.
    """
    return _apply_quality_rules(docs, F.col("doc_id"), rules, references)


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: list[LanguageReference] | None = None,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their original columns."""
    return (
        _apply_quality_rules(docs, F.struct("*").alias("row"), rules, references)
        .filter("kept")
        .select("row.*")
    )
