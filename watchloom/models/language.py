"""LLM-generated incident explanations, based on findings and retrieved wiki passages."""

import itertools
import json
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchloom.functions.columns import coalesce_to_empty_array
from watchloom.functions.text import ascii_terms
from watchloom.operators.evidence import format_prompt_line
from watchloom.operators.groups import top_n_per_group
from watchloom.operators.joins import join_skewed

# Maps a batch of prompts to one response per prompt. Runs on the executors.
LanguageModel = Callable[[Sequence[str]], Sequence[str]]

PROMPTS_PER_CALL = 32

_RESPONSE_TEMPLATE = json.dumps(
    {"explanation": "the likely cause and why", "remedy": "what to do"}
)


def select_top_passages(
    tickets: DataFrame, retrieved_pages: DataFrame, sections: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return ``(incident_id, passages, sources)`` with the top sections of each ticket's retrieved pages.

    Sections are ranked by term overlap with the ticket summary.
    """
    term_overlap = F.size(F.array_intersect("asked", "terms"))
    candidates = (
        retrieved_pages.selectExpr("incident_id", "page_id", "rank AS page_rank")
        .join(
            tickets.select("incident_id", ascii_terms("summary").alias("asked")),
            "incident_id",
        )
        .transform(
            join_skewed,
            sections.withColumn("terms", F.array_distinct(ascii_terms("text"))),
            ["page_id"],
        )
    )
    return (
        top_n_per_group(
            candidates,
            ["incident_id"],
            [term_overlap.desc(), "page_rank", "chunk_no"],
            top_n,
        )
        .groupBy("incident_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "text", "url"))).alias("found")
        )
        .selectExpr(
            "incident_id",
            "found.text AS passages",
            "array_distinct(found.url) AS sources",
        )
    )


def with_prompt(findings: DataFrame, passages: DataFrame) -> DataFrame:
    """Add ``passages``, their ``sources`` and the ``prompt`` to each ticket's findings."""
    prompt = F.concat_ws(
        "\n",
        F.concat_ws(
            " ",
            F.lit("You are helping an on-call engineer with incident"),
            "incident_id",
        ),
        F.concat(F.lit("Service: "), "service"),
        F.concat(F.lit("Summary: "), "summary"),
        format_prompt_line("Evidence", "evidence", "\n- "),
        format_prompt_line("Passages from the wiki", "passages", "\n- "),
        F.lit(
            f"Using only the above, answer with JSON of this form: {_RESPONSE_TEMPLATE}"
        ),
    )
    enriched = findings.join(passages, "incident_id", "left")
    return enriched.withColumns(
        {name: coalesce_to_empty_array(name) for name in ("passages", "sources")}
    ).withColumn("prompt", prompt)


def with_answers(df: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Run ``model`` on each ``prompt`` and add ``explanation``, ``remedy`` and ``answered_by``.

    If there is no model or its response is invalid, fall back to the rule-based findings and the top passage, and set
    ``answered_by`` to ``rules``. This way, alerting does not depend on a model.
    """

    def generate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for prompts in batches:
            prompt_batches = itertools.batched(prompts, PROMPTS_PER_CALL)
            yield pd.Series(
                [answer for batch in prompt_batches for answer in model(batch)]
            )

    response = F.lit(None).cast("string")
    if model is not None:
        response = F.pandas_udf(generate, "string").asNondeterministic()("prompt")
    answer = F.from_json(
        F.regexp_extract("reply", r"(?s)\{.*\}", 0), "explanation STRING, remedy STRING"
    )
    is_valid = F.expr("answer.explanation IS NOT NULL AND answer.remedy IS NOT NULL")
    fallbacks = {
        "explanation": F.concat_ws(". ", "root_cause_hypothesis", "evidence"),
        "remedy": F.concat_ws(
            ". ",
            "recommended_actions",
            F.concat(F.lit("From the wiki: "), F.get("passages", 0)),
        ),
    }
    answer_cols = {
        name: F.when(is_valid, F.col(f"answer.{name}")).otherwise(fallback)
        for name, fallback in fallbacks.items()
    }
    return (
        df.withColumn("reply", response)
        .withColumn("answer", answer)
        .withColumns(answer_cols)
        .withColumn("answered_by", F.when(is_valid, "model").otherwise("rules"))
        .drop("reply", "answer")
    )
