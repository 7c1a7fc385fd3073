"""Queries that apply the corpus operators to the full ``documents`` table of a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    crc32,
    inline,
    inline_outer,
    lit,
    sha2,
    size,
    sort_array,
)

from weirhouse.llm.decontamination import (
    ContaminationRule,
    extract_benchmark_ngrams,
    with_contamination,
)
from weirhouse.llm.fingerprints import cluster_by_fingerprint
from weirhouse.llm.licenses import LicenseScanner, find_license_matches
from weirhouse.llm.line_dedup import drop_boilerplate_lines
from weirhouse.llm.near_dedup import cluster_near_duplicates
from weirhouse.llm.packing import pack_pieces
from weirhouse.llm.phrase_index import PhraseIndex
from weirhouse.llm.quality import (
    LEAST_SCORE,
    fit_quality_model,
    is_held_out,
    quality_score,
)
from weirhouse.llm.sharding import assign_shards, text_shard_key, text_size_bytes
from weirhouse.llm.surrogates import replace_entities
from weirhouse.llm.token_counts import WordPieceCounter, count_word_pieces
from weirhouse.llm.tokenizing import (
    TokenEncoder,
    tokenize_into_chunks,
    get_tokenizer_path,
)
from weirhouse.plans.workspace import materialise
from weirhouse.sources.tables import read_table

SHARDS = 8
SEQUENCE_LENGTH = 4096
PHRASE_SLOP = 2

SURROGATE_KEY_SETTING = "spark.weirhouse.surrogates.secret"

# This key is public: it makes demo runs reproducible but provides no security.
_DEMO_KEY = "trial"


def load_training_encoder(tokenizer_dir: str | None = None) -> TokenEncoder:
    """Load the tokenizer for training sequences, which uses id 1 as the end-of-document token."""
    return TokenEncoder.from_file(
        get_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=1, by_word=True
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII replaced by surrogates, plus the count and kinds of replaced mentions."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_KEY)
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_entities(documents, key, kinds_into="kinds").select(
        "doc_id",
        "text",
        size("kinds").cast("bigint").alias("n_replaced"),
        array_join(sort_array(array_distinct("kinds")), ",").alias("kinds"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the copy to keep."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, co-locating identical texts and minimizing the largest shard."""
    sizes_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        text_size_bytes().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        text_shard_key().alias("key"),
    )
    sharded_df = assign_shards(
        materialise(sizes_df),
        SHARDS,
        key=col("key"),
        size=col("size"),
        order=["doc_id"],
    )
    law_col = lit("bytes").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 20% holdout set."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    scored_df = documents.select(
        "doc_id", is_held_out().alias("held_out"), quality_score(model).alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= LEAST_SCORE).cast("int"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, with a count and checksum of the matched items."""
    index = PhraseIndex.build(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return with_contamination(index, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def benchmark_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every match of a benchmark n-gram in the documents, either exact or within ``PHRASE_SLOP``."""
    ngrams = extract_benchmark_ngrams(
        read_table(spark, data_dir, "benchmark"), ContaminationRule.window
    )
    index = PhraseIndex.build(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    matches_df = index.with_matches(ngrams, slop=PHRASE_SLOP).select(
        "doc_id", inline("matches")
    )
    return matches_df.withColumnRenamed("label", "item_id")


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's greedy WordPiece tokens using a 32,000-token vocabulary."""
    counter = WordPieceCounter.from_sentencepiece(
        get_tokenizer_path("piece_bpe_32k.model")
    )
    return read_table(spark, data_dir, "documents").select(
        "doc_id", count_word_pieces(counter).alias("n_tokens")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document chunk, with a checksum of its token ids."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Assign document chunks to training sequences. Token ids are replaced by a checksum to avoid shuffling them."""
    chunks_df = tokenize_into_chunks(
        documents, load_training_encoder(), SEQUENCE_LENGTH
    )
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license notice with its position. Documents without a notice get one row with nulls."""
    scanned_df = read_table(spark, data_dir, "documents").withColumn(
        "matches", find_license_matches(LicenseScanner())
    )
    return scanned_df.select("doc_id", inline_outer("matches"))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines repeated within each source, and count the lines dropped per document."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return drop_boilerplate_lines(documents, "source", count_into="n_lines_dropped")


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster similar documents by joining on their fingerprint bands."""
    return cluster_by_fingerprint(read_table(spark, data_dir, "documents"))
