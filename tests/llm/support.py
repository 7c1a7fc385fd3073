"""Synthetic corpus builders and pure-Python reference implementations of the operators."""

import random
import re
import string
from collections.abc import Iterable, Mapping
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from weirhouse.plans.literals import create_literal_table

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Élan élan ÉLAN 𝒳😀 a b",
    "nul\x00inside",
    "x" * 70_000,
]

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMN_NAMES = """key size place position number run class bucket line page site changes dropped_places document
    term words label _block _place a.b""".split()


def random_text(seed: object, num_words: int) -> str:
    """Generate seeded random words, so that texts with different seeds share no passages."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def replace_words(text: str, seed: object, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` of its words replaced by random ones."""
    words = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(words)), num_replacements):
        words[index] = random_text((seed, index), 1)
    return " ".join(words)


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition documents DataFrame with sequential IDs starting at 0."""
    return documents(spark, enumerate(texts))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame from ``(doc_id, text)`` pairs."""
    return create_literal_table(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each missing column in ``CONFLICTING_COLUMN_NAMES``, using its name as its value."""
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES if name not in df.columns}
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    """Assert that ``df`` is non-empty and the columns added by ``with_conflicting_columns`` are unchanged."""
    rows = df.collect()
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def shingle_set(text: str | None, width: int = 5) -> frozenset:
    """Return the text's distinct shingles as tuples of words."""
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_clusters(texts: Mapping[int, str | None]) -> list[tuple[int, int, int]]:
    """Return ``(doc_id, shingle count, minimum doc_id in its cluster)`` for each document.

    Clusters are the connected components formed by pairs with a Jaccard similarity of at least 0.75.
    """
    shingles = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        sizes = sorted([len(shingles[left_id]), len(shingles[right_id])])
        if 4 * sizes[0] >= 3 * sizes[1] > 0 and 7 * len(
            shingles[left_id] & shingles[right_id]
        ) >= 3 * sum(sizes):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles[doc_id]), min(clusters[doc_id])) for doc_id in shingles
    )
