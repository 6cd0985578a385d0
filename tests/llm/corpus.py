"""Helpers for building small test corpora. All text, including any abusive text, is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.helpers import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for their own intermediate or output columns.
CONFLICTING_COLUMNS = "key row size rank node hash score kept words count first group queue cues hub".split()


def random_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate random words. Texts from different seeds have no shingles in common."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at the given positions with new ones."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"z{tag}x{position}"
    return " ".join(words)


def tokenize_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return [word.encode().lower().decode() for word in tokenize_words(text)]


def get_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    """Return the distinct word shingles. A non-empty text below ``shingle_size`` is one shingle."""
    words = tokenize_lowercase(text)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def find_similar_components(sets: list[set], threshold_pct: int = 80) -> list[int]:
    """Label each set with the lowest index in its connected component, by Jaccard similarity."""
    labels = list(range(len(sets)))
    for i, current in enumerate(sets):
        for j in range(i):
            if current and 100 * len(current & sets[j]) >= threshold_pct * len(
                current | sets[j]
            ):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text[, lang, source])`` tuples."""
    full_rows = [(*(*row, "en", "web")[:4], len(row[1] or "")) for row in rows]
    return make_df(spark, DOCUMENTS_SCHEMA, full_rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' column names and have an unexpected type."""
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, create_map(lit("extra"), lit(1)))
    )


def run_sql(query: str, **tables: DataFrame) -> pa.Table:
    """Run a DuckDB query against the given DataFrames."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(query))


LONG_TEXT = "\n".join(random_text(f"line {i}", 100) for i in range(1100))

EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\r\n\x0b\x0c", "en", None),
    (4, "One", None, "web"),
    (5, "one", "en", ""),
    (6, "É é İ ß ǅ 𝒳 股票 🙂 e\u0301 a\u00a0b\u2003c\x85d\x1ce\x00f", "de", "𠀀"),
    (7, "12 34 -- ?", "de", "～"),
    (8, random_text("twice", 70), "en", "web"),
    (8, random_text("twice", 70), "en", "web"),
    (8, random_text("same id", 70), "de", "news"),
    (9, random_text("twice", 70), "en", "news"),
    (None, random_text("no id", 70), "en", "web"),
    (None, random_text("twice", 70), "en", "web"),
    (-(2**63), "x" * 3000, "en", "web"),
    (2**63 - 1, LONG_TEXT, "en", "books"),
]
