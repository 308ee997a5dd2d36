"""Test helpers for building small corpora. All texts are synthetic."""

import os
import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = """row digest text_hash kept ids spans rest shard identity measures keep_id group_size content tokenizer node
    start size n_words counts word data a.b""".split()

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es or nt ea ti st wh ing".split(),
    "de": "sch ung ein ich keit ver ge ü ä au pf tz lich be zu".split(),
    "ru": "ст но то на ен ов ни ра во ко ль ый щи".split(),
}
_COMMON_WORDS = {
    "en": "the of and to a in is".split(),
    "de": "der die und das mit".split(),
    "ru": "и в не на что".split(),
}


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate sentences of random pseudo-words, with about a third of the words drawn from the language's stop words."""
    rng = random.Random(f"{lang}{seed}")

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(_COMMON_WORDS[lang])
        return "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 4)))

    sentences = (
        " ".join(generate_word() for _ in range(min(12, n_words - offset)))
        for offset in range(0, n_words, 12)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank, very long and unusual texts, duplicates (text, row, ID) and null IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, generate_text(1, 80)),
        (5, generate_text(1, 80)),
        (6, generate_text(2, 90)),
        (6, generate_text(2, 90)),
        (7, generate_text(3, 70)),
        (7, generate_text(4, 70)),
        (None, generate_text(5, 75)),
        (None, None),
        (8, generate_text(6, 40_000)),
        (9, "a" * 5000),
        (
            10,
            "It's  they'LL 12 3.5\u00a0e\u0301 世界 🙂🙂 <|endoftext|> ΟΔΟΣ İ\x00\x1c\u2028 end \r\n",
        ),
        (11, "one two three\n\none two three\n \n \n#1 & <b>|\none two three"),
        (-(2**62), "12 345 ... !!!"),
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = True
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang])`` rows, adding ``CONFLICTING_COLUMNS`` by default."""
    docs = spark.createDataFrame(
        [(*row, None)[:3] for row in rows], "doc_id BIGINT, text STRING, lang STRING"
    )
    return docs.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS if clashing)
    )


def to_row_counter(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset of tuples, converting list values to tuples."""
    collected = df.select(*columns or "*").collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in collected
    )


def assert_columns_pass_through(result_df: DataFrame, input_df: DataFrame) -> None:
    assert result_df.dtypes == input_df.dtypes
    assert {row[-len(CONFLICTING_COLUMNS) :] for row in result_df.collect()} == {
        tuple(CONFLICTING_COLUMNS)
    }


def assert_no_python_udfs(df: DataFrame, capsys) -> None:
    df.explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
