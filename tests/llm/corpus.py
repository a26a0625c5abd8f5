"""Helpers for building small test corpora. All languages and texts are synthetic."""

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyglass.llm.documents import SCHEMA
from tests.building import make_df

SYLLABLES = {
    "ka": "ka ki ku ta to mi na no ru shi".split(),
    "ol": "ol eb ür sch ung ach ber ver heit ß".split(),
    "ви": "ви да но ст ой ра ле ни жу ба".split(),
    "qw": "qw xz yj fp wq zy jx pf vq dz".split(),
}

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = """doc row rows kept content digest keep_id fingerprint piece rank start end units cuts
    line lines number place token keys size rate weight copy ticket origin document lot grams score
    verdict spans block trained_on length offset count _salt _group a.b""".split()

_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_text(seed: int, num_words: int, language: str = "ka") -> str:
    """Generate a single line of sentences containing exactly `num_words` words."""
    rng, sentences = Random(f"{seed}{language}"), []
    while num_words:
        sentence_length = min(num_words, rng.randint(4, 9))
        words = (
            "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
            for _ in range(sentence_length)
        )
        first, *rest = words
        sentences.append(" ".join([first.title(), *rest]) + ".")
        num_words -= sentence_length
    return " ".join(sentences)


def make_edge_case_rows(long_text_words: int = 150_000) -> list[tuple]:
    """Return rows with nulls, blank and very long texts, duplicate rows and IDs, and special characters."""
    duplicate_row = (903, generate_text(903, 60), "ka", "a", 7)
    return [
        (None, None, None, None, None),
        (None, generate_text(900, 40), "ka", "a", None),
        (900, None, "ka", None, 5),
        (901, "", None, "b", 0),
        (902, " \t\n\x0b\x0c\r\n", "ol", "b", -1),
        duplicate_row,
        duplicate_row,
        (903, generate_text(904, 35, "ol"), "ol", "b", 1),
        (-(2**63), "İ É🙂\x00\xa0x\x1cy\x85 <|endoftext|>\r\n", None, "", 0),
        (2**63 - 1, "One", None, "a", 3),
        (905, "12 + 34 ?", "ka", "a", 9),
        (906, generate_text(906, long_text_words), "ka", "c", 0),
    ]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame with an extra column for each name in `CONFLICTING_COLUMNS`."""
    return make_df(spark, SCHEMA, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("other"))
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(text: str | None, width: int) -> list[str]:
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return [" ".join(words[start : start + width]) for start in starts]


def sort_rows(rows) -> list[tuple]:
    """Sort rows into a deterministic order, even if they contain nulls."""
    return sorted(rows, key=repr)
