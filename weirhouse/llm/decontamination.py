"""Benchmark decontamination: find training documents that contain benchmark passages using a corpus phrase index."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    explode,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)

from weirhouse.functions.columns import unique_column_name
from weirhouse.llm.phrase_index import PhraseIndex, word_count, tokenize
from weirhouse.llm.tables import bind_once


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if benchmark n-gram matches cover at least ``percent`` percent of its words.

    An n-gram is any ``window`` consecutive words of a benchmark item, or the whole item if it is shorter. Each word of
    a match may be up to ``slop`` positions out of place.
    """

    window: int = 13
    percent: int = 5
    slop: int = 0

    def is_met(self, num_matched_words: Column, num_words: Column) -> Column:
        """Return whether a document with these matched and total word counts is contaminated."""
        return (num_matched_words > 0) & (
            100 * num_matched_words >= self.percent * num_words
        )


def extract_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the word n-grams of a benchmark's ``text`` column, as phrases labelled with their ``item_id``."""
    items = benchmark.select(
        col("item_id").alias("label"), tokenize("text").alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice("words", start, window))
    return items.select("label", explode(ngrams).alias("words"))


def with_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Add ``matches``, ``item_ids``, ``n_words``, ``n_hit`` and ``contaminated`` to every indexed document.

    A word covered by several matches counts once. Texts are never truncated; null and empty texts have no words and
    are clean. Each row is evaluated on its own text, even if its id is null or duplicated. Benchmark items without
    words match nothing, and duplicate items count once. An item with a null id contributes to ``n_hit`` but is omitted
    from ``item_ids``. An empty corpus returns no rows, and an empty benchmark leaves every document clean.
    """
    matched_df = index.with_matches(
        extract_benchmark_ngrams(benchmark, rule.window), slop=rule.slop
    )
    counts_df = matched_df.withColumn("n_words", word_count(index.text)).withColumns(
        {
            "item_ids": sort_array(array_distinct(array_compact("matches.label"))),
            "n_hit": _count_matched_words(col("matches"), col("n_words")),
        }
    )
    return counts_df.withColumn(
        "contaminated", rule.is_met(col("n_hit"), col("n_words"))
    )


def drop_contaminated(
    index: PhraseIndex,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows that ``with_contamination`` would flag. Clean rows are returned unchanged, including duplicates."""

    def is_contaminated(matches: Column) -> Column:
        meets_threshold = bind_once(
            word_count(index.text),
            lambda n: rule.is_met(_count_matched_words(matches, n), n),
        )
        return (size(matches) > 0) & meets_threshold

    matches_col = unique_column_name(index.documents, "matches")
    matched_df = index.with_matches(
        extract_benchmark_ngrams(benchmark, rule.window), matches_col, slop=rule.slop
    )
    return matched_df.filter(~bind_once(col(matches_col), is_contaminated)).drop(
        matches_col
    )


def _count_matched_words(matches: Column, num_words: Column) -> Column:
    """Count the words covered by a match, ignoring positions where an approximate match extends outside the text."""
    spans = transform(
        matches,
        lambda match: sequence(match["start"], match["start"] + match["length"] - 1),
    )
    return size(
        F.filter(
            array_distinct(flatten(spans)), lambda pos: (pos >= 0) & (pos < num_words)
        )
    ).cast("bigint")
