"""Tests for quality rules, language identification and HTML main text extraction."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.support import (
    assert_columns_pass_through,
    assert_no_python_udfs,
    to_row_counter,
    make_edge_case_rows,
    generate_text,
    table,
)
from watchloom.llm import html_text, language_id, quality

CLEAN = [
    (100 + i, generate_text(i, 50 + 7 * i, lang), lang)
    for i, lang in enumerate(["en", "de", "ru"] * 20)
]
BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_base_metrics_match_brute_force(spark, capsys):
    unique_words = [f"w{i}" for i in range(60)]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:45] + unique_words[:15],
        unique_words[:44] + unique_words[:15],
    ]
    rows = (
        make_edge_case_rows()
        + [(20, "a b"), (21, "a a a a")]
        + [(22, " ".join(words)) for words in boundary_cases]
    )
    quality_df = quality.evaluate_quality(table(spark, rows))
    expected = Counter(
        (doc_id, *brute_force.compute_base_metrics(text)) for doc_id, text in rows
    )
    assert to_row_counter(quality_df, "doc_id", *BASE_COLUMNS) == expected
    assert quality_df.filter(
        "kept = base_failed OR class_distance IS NOT NULL"
    ).isEmpty()
    assert_no_python_udfs(quality_df, capsys)


def test_jensen_shannon_distance_matches_known_values(spark):
    cases = [
        ([2, 2], [0.5, 0.5]),
        ([3, 0], [0.0, 1.0]),
        ([4, 0], [0.5, 0.5]),
        ([0, 0], [0.5, 0.5]),
    ]
    columns = (
        quality.js_distance(F.lit(counts), F.lit(sum(counts)), F.lit(probs))
        for counts, probs in cases
    )
    assert list(spark.range(1).select(*columns).first()) == pytest.approx(
        [0, 1, math.sqrt(0.311278), None], abs=1e-6
    )


def test_drops_low_quality_and_keeps_prose_despite_duplicate_spam(spark):
    words = generate_text(70, 1500).split()
    low_quality_texts = [
        " ".join(words).upper(),
        " | ".join(words),
        "$$$ ".join(words),
        " ".join(w for w in words if len(w) > 3),
    ]
    mislabelled_rows = [
        (90, generate_text(71, 300, "de"), None),
        (91, generate_text(72, 300, "ru"), "en"),
        (92, generate_text(73, 300), "rare"),
    ]
    spam_rows = [
        (1000 + i, " | ".join(generate_text(74, 900, "de").split()), "de")
        for i in range(60)
    ]
    docs = table(
        spark,
        [
            *CLEAN,
            *mislabelled_rows,
            *spam_rows,
            *((doc_id, text, "en") for doc_id, text in enumerate(low_quality_texts)),
            (9, None),
        ],
    )
    filtered_df = quality.drop_low_quality(docs)
    assert to_row_counter(filtered_df, "doc_id", "text", "lang") == Counter(
        CLEAN + mislabelled_rows
    )
    assert_columns_pass_through(filtered_df, docs)


def test_rejects_keyword_lists_at_or_above_min_word_count(spark):
    # Synthetic keyword lists: prose with the stop words removed. The last list has two stop words added back.
    keywords = [
        word for word in generate_text(75, 600).split() if len(word.strip(".")) > 3
    ]
    keyword_lists = [
        keywords[:99],
        keywords[:100],
        keywords[:150],
        [*keywords[:148], "the", "of"],
    ]
    texts = [
        *map(" ".join, keyword_lists),
        *(generate_text(seed, 100) for seed in range(200, 240)),
    ]
    docs = table(spark, [(doc_id, text, "en") for doc_id, text in enumerate(texts)])
    # The reference gives seven stop words a combined frequency of 25%, roughly their share in real prose.
    class_distribution = next(
        fitted.classes
        for fitted in quality.fit_references(table(spark, CLEAN))
        if fitted.lang == "en"
    )
    reference = quality.LanguageReference(
        "en",
        class_distribution,
        "the of and to a in is".split(),
        [0.25 / 7] * 7 + [0.75],
    )
    rejected_df = quality.evaluate_quality(docs, references=[reference]).filter(
        "NOT kept"
    )
    assert to_row_counter(rejected_df, "doc_id") == Counter([(1,), (2,), (3,)])


def test_fit_references_counts_duplicate_texts_once(spark):
    unique_rows = [(doc_id, generate_text(doc_id, 40), "en") for doc_id in range(1300)]
    duplicate_rows = [
        (5000 + doc_id, text, lang) for doc_id, text, lang in unique_rows[:1200]
    ]
    null_id_row = (None, generate_text(2000, 40), "en")
    duplicated_df = table(
        spark, [*unique_rows, *duplicate_rows, *[unique_rows[-1], null_id_row] * 3]
    )
    assert quality.fit_references(duplicated_df) == quality.fit_references(
        table(spark, [*unique_rows, null_id_row])
    )


def test_skips_reference_check_below_min_length(spark):
    references = quality.fit_references(table(spark, CLEAN))
    uppercase_df = table(spark, [(1, generate_text(0, 60).upper(), "en")])
    for min_chars, expected_kept in [
        (len(generate_text(0, 60)), False),
        (len(generate_text(0, 60)) + 1, True),
    ]:
        rules = quality.QualityRules(class_test_min_chars=min_chars)
        assert (
            quality.evaluate_quality(uppercase_df, rules, references).first()["kept"]
            == expected_kept
        )


@pytest.fixture(scope="module")
def model(spark):
    return language_id.train(
        table(
            spark,
            [*CLEAN, *make_edge_case_rows(), (90, None, "en"), (91, "123", "digits")],
        )
    )


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    offsets = np.cumsum([0, *rng.integers(0, 7, 60)])
    scores = rng.integers(-6, 1, (offsets[-1], 3)).astype(np.float32)
    starts, labels = language_id.viterbi(scores, offsets, 3.0)
    word_labels = np.repeat(labels, np.diff([*starts, len(scores)]))

    def score_path(start: int, path: tuple) -> float:
        return sum(
            scores[start + i, label] for i, label in enumerate(path)
        ) - 3 * np.count_nonzero(np.diff(path))

    for start, end in itertools.pairwise(offsets):
        best_score = max(
            score_path(start, path)
            for path in itertools.product(range(3), repeat=end - start)
        )
        assert score_path(start, tuple(word_labels[start:end])) == best_score


def test_identifies_language_of_unseen_texts_ignoring_lang_column(spark, model):
    rows = [
        (i, generate_text(500 + i, 8, lang), lang)
        for i, lang in enumerate(["en", "de", "ru"] * 30)
    ]
    predictions_df = language_id.identify_languages(
        table(spark, [(i, text, "en") for i, text, _ in rows]), model
    )
    assert model.languages == ["de", "en", "ru"]
    assert to_row_counter(predictions_df, "doc_id", "lang_pred") == Counter(
        row[::2] for row in rows
    )


def test_splits_mixed_language_text_into_spans_but_not_at_a_single_short_word(
    spark, model
):
    segments = [
        (f"{generate_text(600, 24)} der {generate_text(601, 48)}", "en"),
        ("щи", "ru"),
        (generate_text(602, 24, "de"), "de"),
    ]
    text = "  42\n".join(segment for segment, _ in segments)
    prediction = language_id.identify_languages(
        table(spark, [(0, "first"), (1, text)]).coalesce(1), model
    ).collect()[1]
    assert [
        (text[start:end], lang) for start, end, lang in prediction["spans"]
    ] == segments
    assert prediction["lang_pred"] == "en" and 0.6 < prediction["score"] < 0.8


def test_language_is_undetermined_only_for_texts_without_letters(spark, model):
    rows = [*make_edge_case_rows(), (20, "世界"), (21, "ª")]
    predictions_df = language_id.identify_languages(
        table(spark, rows).repartition(12), model
    )
    expected = Counter(
        (doc_id, not any(map(str.isalpha, text or "")), True) for doc_id, text in rows
    )
    assert (
        to_row_counter(
            predictions_df.selectExpr(
                "doc_id", "lang_pred = 'und'", "score BETWEEN 0 AND 1"
            )
        )
        == expected
    )


def test_language_is_undetermined_without_training_labels(spark):
    docs = table(spark, make_edge_case_rows()[:5])
    assert to_row_counter(
        language_id.identify_languages(docs, language_id.train(docs)),
        "lang_pred",
        "score",
    ) == {("und", 0.0): 5}


LONG = generate_text(700, 60)
OTHER = generate_text(701, 50)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{generate_text(i, 9)}</a>' for i in range(8))
    + "</ul>"
)

# Synthetic HTML pages, each paired with its expected main text blocks.
PAGES = {
    "semantic tags": (
        f"""<!DOCTYPE html><title>a <b> c</title><script>x = "</p>"</script><header><h1>Site</h1></header>
        <nav><nav>{LINKS}</nav>{OTHER}</nav><!-- <p>{OTHER} --><article><header><h1>Head</h1>by me</header>
        <p><b>Fish &amp;\n chi</b>ps&#33; <a href="x" title='>'>1 &lt; 2</a><br>3 < 4<p class="ad">Buy<p>{LONG}</p>
        <div><div><p>End.</p></div></div><section id="comments"><article>{OTHER}</article></section></article>
        <div>{OTHER}</div><form><p>{OTHER}</form><footer>{OTHER}""",
        ["Head", "Fish & chips! 1 < 2 3 < 4", LONG, "End."],
    ),
    "no hints at all": (
        f"""<div>Welcome!</div><div>{LINKS}</div><div>Cheap flights</div><div><h2>Head</h2><p>A.<p>B.<p>C.<p>{LONG}
        <p>D.<p>E.<p>F.<p>G.</div><div>All rights reserved</div><div><div>{LINKS}</div></div>""",
        ["Head", "A.", "B.", "C.", LONG, "D.", "E.", "F.", "G."],
    ),
    "an article in two stretches": (
        f"<div>{LONG}</div><div><div class='banner'>Buy</div></div><div>{OTHER}</div><div>{LINKS}</div><div>Bye</div>",
        [LONG, OTHER],
    ),
    "a story that goes on after its largest container": (
        f"""<div class=part1><h1>Head</h1><p>{LONG}<p>{LONG}</div><div class=part2>{OTHER}</div>
        <div class=part3><p>End.</div><div>All rights reserved</div>""",
        ["Head", LONG, LONG, OTHER, "End."],
    ),
    "a story that begins before its largest container": (
        f"<main><div class=part1><p>{OTHER}</div><div class=part2><p>{LONG}<p>{LONG}</div></main><p>{OTHER}",
        [OTHER, LONG, LONG],
    ),
    "notices and longer comments without telling names": (
        f"""<div class=a>{OTHER}</div><div class=b><h1>Head</h1><div class=c><p>A.<p>{LONG}
        <div><div class=ad>Buy</div></div><p>End.</div></div>
        <div class=d>{f"<div class=e><b>Al</b><p>{OTHER}</div>" * 2}</div>""",
        ["Head", "A.", LONG, "End."],
    ),
    "a table as layout and breaks as paragraphs": (
        f"<table><tr><td>{LINKS}About us<td>{LONG}<br> <br/>{OTHER}<br>End.<td>Cheap flights</table>",
        [LONG, f"{OTHER} End."],
    ),
    "a short article": (
        f"<div class='has-sidebar'><aside>{LONG}</aside><main><p>Hi.</main></div>",
        ["Hi."],
    ),
    "only furniture": (f"<nav>{LINKS}</nav><p hidden>{LONG}<script>{LONG}", []),
    "no markup": ("just\n text", ["just text"]),
    "deep nesting": ("<div>" * 20_000 + LONG + "</span>" * 20_000, [LONG]),
    "tags that never end": (LONG + "<a b='" * 50_000, [LONG]),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, expected_blocks = PAGES[name]
    assert html_text.main_text(html) == "\n\n".join(expected_blocks)


def test_extract_main_text_returns_one_row_per_page_on_edge_cases(spark):
    long_page = (3, "", f"<p>{LONG}</p>" * 8000, "\n\n".join([LONG] * 8000))
    rows = [
        (1, None, None, ""),
        (None, "u", "", ""),
        (2, "u", "<p>a", "a"),
        (2, "u", "<p>a", "a"),
        long_page,
    ]
    pages_df = spark.createDataFrame(
        [row[:3] for row in rows], "page_id BIGINT, url STRING, html STRING"
    )
    extracted_df = html_text.extract_main_text(
        pages_df.withColumn("text", F.lit("clash"))
    )
    assert to_row_counter(extracted_df) == Counter(
        (page_id, url, text) for page_id, url, _, text in rows
    )
