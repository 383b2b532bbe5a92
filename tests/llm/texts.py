"""Synthetic text, edge-case rows and shared helpers for the corpus operator tests."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    "two words",
    "Ünï çödé not split 漢字 🙂",
    "ünï çödé not split 漢字 🙂",
    "nul\0inside\r\nand a\x1cseparator\n\n",
]

# Names that collide with the operators' internal columns, plus one that requires quoting.
CLASHING_COLUMNS = "block row payload node count size document text_hash removed route words a.b".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class RandomTextGenerator(random.Random):
    """Generate random words so that texts overlap only where a test adds shared content."""

    def words(self, count: int) -> list[str]:
        syllables = "ba ko mi ru te sha lö qui ven dor".split()
        return [
            "".join(self.choices(syllables, k=self.randint(2, 4))) for _ in range(count)
        ]

    def prose(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for pos, word in zip(
            self.sample(range(len(words)), num_edits), self.words(num_edits)
        ):
            words[pos] = f"x{word}"
        return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").translate(_LOWER))


def shingle_set(words: Sequence[str], size: int) -> set[tuple]:
    return {
        tuple(words[pos : pos + size])
        for pos in range(max(len(words) - size + 1, bool(words)))
    }


def are_similar(left: set, right: set, percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def connected_components(adjacency: Sequence[Sequence[int]]) -> list[list[int]]:
    """Return the connected component of each node as a list of node indices."""
    components = [None] * len(adjacency)
    for start in range(len(adjacency)):
        if components[start] is None:
            components[start] = component = [start]
            for node in component:
                for neighbour in adjacency[node]:
                    if components[neighbour] is None:
                        components[neighbour] = component
                        component.append(neighbour)
    return components


def with_edge_case_rows(texts: Sequence[str]) -> list[tuple]:
    """Return (doc_id, text) rows for the given texts and ``EDGE_CASE_TEXTS``.

    Also appends a duplicate of the first row, a copy of it with a null id, and an all-null row.
    """
    rows = [(2**40 + i, text) for i, text in enumerate([*texts, *EDGE_CASE_TEXTS])]
    return [*rows, rows[0], (None, texts[0]), (None, None)]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_clashing_columns(make_df(spark, "doc_id long, text string", rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sort_rows(tuple(row.values()) for row in df.toArrow().to_pylist())
