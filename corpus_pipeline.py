"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve their input columns, and all accept an empty DataFrame.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from weirhouse.llm.decontamination import drop_contaminated
from weirhouse.llm.line_dedup import drop_boilerplate_lines
from weirhouse.llm.near_dedup import drop_near_duplicates
from weirhouse.llm.phrase_index import PhraseIndex
from weirhouse.llm.quality import drop_low_quality, fit_quality_model, is_held_out
from weirhouse.llm.queries import build_packing_manifest
from weirhouse.llm.tables import materialize_result
from weirhouse.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and drop the documents it rejects.

    Null text is treated as empty. If there are no labels, all documents are kept.
    """
    model = fit_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return drop_low_quality(docs, model)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source and recompute ``n_chars``. All rows are kept; null text stays null."""
    return drop_boilerplate_lines(docs, "source").withColumn(
        "n_chars", length("text").cast("bigint")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest ID per near-duplicate cluster.

    Rows with no words or a null ID are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text. Null and empty texts are kept."""
    return drop_contaminated(
        PhraseIndex.build(docs), read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence. Null or empty text contributes only its EOS token."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", keep_one_of_each),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(partial(stage, spark, docs, sf_dir), name)
    return docs
