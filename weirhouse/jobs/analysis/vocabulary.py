"""Token counts and word grouping for text columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    length,
    lower,
    min_by,
    sort_array,
    split,
    struct,
    substring,
    upper,
)

from weirhouse.functions.text import words
from weirhouse.operators.combine import union_with_label


def count_tokens(df: DataFrame, column: str) -> DataFrame:
    """Count the occurrences of each lowercased word and of each character within those words.

    Character counts are derived from the aggregated word counts to avoid reprocessing the full text.
    """
    word_counts_df = (
        df.select(explode(words(lower(column))).alias("token"))
        .groupBy("token")
        .agg(count("*").alias("occurrences"))
    )
    char_counts_df = (
        word_counts_df.select(explode(split("token", "")).alias("token"), "occurrences")
        .groupBy("token")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    return union_with_label("unit", {"word": word_counts_df, "char": char_counts_df})


def group_words_by_initial(words_df: DataFrame) -> DataFrame:
    """Group ``word`` by first letter and return the word count, distinct uppercased words and longest word.

    Duplicates are pre-aggregated, so each collected list scales with vocabulary size rather than input size.
    """
    word_counts_df = _key_by_initial(words_df).groupBy("initial", "value").count()
    return word_counts_df.groupBy("initial").agg(
        F.sum("count").alias("word_count"),
        sort_array(collect_list("value")).alias("words"),
        min_by("value", struct(-length("value"), "value")).alias("longest"),
    )


def filter_words_by_initial(words_df: DataFrame, initial: str) -> DataFrame:
    """Return the uppercased words for one ``group_words_by_initial`` key, one per row, including duplicates."""
    return _key_by_initial(words_df).filter(col("initial") == initial).select("value")


def _key_by_initial(words_df: DataFrame) -> DataFrame:
    return words_df.select(
        substring(lower("word"), 1, 1).alias("initial"), upper("word").alias("value")
    )
