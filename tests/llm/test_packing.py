import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    corpus,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from weirhouse.llm import tokenizing
from weirhouse.llm.packing import assemble_sequences, pack_pieces
from weirhouse.llm.packing_plan import (
    PatternSearchConfig,
    generate_exact_patterns,
    fit_repeat_counts,
    plan_packing,
    round_repeat_counts,
)
from weirhouse.llm.queries import packed_pieces, load_training_encoder
from weirhouse.llm.tokenizing import (
    TokenEncoder,
    tokenize_into_chunks,
    get_tokenizer_path,
)
from weirhouse.plans.literals import create_literal_table

TOKENIZER = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
ENCODER = load_training_encoder()


def encode_to_bytes(text: str | None) -> bytes:
    return np.array(
        [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    ).tobytes()


def validated_sequence_lengths(packed_df, capacity: int) -> list[int]:
    """Return the token count of each sequence, asserting that it has no gaps, overlaps or overflow."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


TEXT_FRAGMENTS = [
    "a",
    "B",
    "Σ",
    "İ",
    "é",
    "́",
    "'s",
    "'",
    "1",
    ".",
    "😀",
    "<|endoftext|>",
    *" \t\n\x0b\x1c\x85  ",
]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=5
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert [ids.tobytes() for ids in ENCODER.encode(pa.array(texts))] == [
        encode_to_bytes(text) for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 0)
    for text in (random_text(0, 50), random_text(0, 90)):
        assert ENCODER.encode(pa.array([text]))[0].tobytes() == encode_to_bytes(text)


def test_whitespace_preserving_tokenizer_round_trips():
    path = get_tokenizer_path("byte_bpe_50k.json")
    text = "Two  spaces\nand ü"
    *ids, eos_id = (
        TokenEncoder.from_file(path, end_id=50256).encode(pa.array([text]))[0].tolist()
    )
    assert (Tokenizer.from_file(path).decode(ids), eos_id) == (text, 50256)


@settings(deadline=None, database=None, max_examples=60)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**9)))
def test_plan_covers_length_histogram_exactly(histogram):
    planned_counts = Counter()
    for pattern, repeats in plan_packing(histogram, 40).items():
        assert (
            repeats > 0 and 0 < sum(length * count for length, count in pattern) <= 40
        )
        for length, count in pattern:
            planned_counts[length] += repeats * count
    assert planned_counts == histogram


def test_pattern_packing_is_optimal_where_best_fit_wastes_one_sixth():
    assert plan_packing({51: 600, 27: 600, 26: 600, 23: 1200}, 100).total() == 900


def test_short_chunks_share_sequences_with_long_chunks():
    assert plan_packing({60: 1000, 25: 1000}, 100).total() == 1000


def test_fitted_patterns_cover_nearly_all_of_a_large_corpus():
    lengths = np.minimum(
        np.random.default_rng(0).lognormal(4.5, 1, 1_000_000).astype(int) + 1, 512
    )
    counts = 10_000 * np.bincount(lengths)
    config = PatternSearchConfig()
    patterns = generate_exact_patterns(counts, config)
    assert set(patterns.sum(axis=1)) == {512}
    pattern_plan, _ = round_repeat_counts(
        patterns, fit_repeat_counts(patterns, counts, config.steps), counts
    )
    plan = plan_packing(
        {length: count for length, count in enumerate(counts.tolist()) if count}, 512
    )
    assert pattern_plan.total() > 0.99 * plan.total()
    assert plan.total() < 1.001 * 10_000 * lengths.sum() / 512


def test_edge_case_documents_round_trip_through_packing(spark, many_tasks):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "a " * 31,
        "a " * 32,
        "a " * 63,
        *(random_text(n, n) for n in [*range(40), 3_000]),
    ]
    packed_df = pack_pieces(
        tokenize_into_chunks(corpus(spark, texts), load_training_encoder(), 32), 32
    )
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    restored = defaultdict(bytes)
    for doc_id, chunk_index, start, length, sequence_id, offset in collect_sorted_rows(
        packed_df.drop("ids")
    ):
        assert start == 32 * chunk_index == len(restored[doc_id]) // 4
        restored[doc_id] += sequences[sequence_id][4 * offset : 4 * (offset + length)]
    assert list(restored.values()) == [encode_to_bytes(text) for text in texts]
    assert validated_sequence_lengths(packed_df, 32) == [
        len(ids) // 4 for ids in sequences.values()
    ]


def test_null_and_duplicate_ids_get_distinct_positions(spark):
    df = with_conflicting_columns(
        documents(spark, [(1, "a"), (1, "a"), (None, "a"), (None, "a")])
    )
    packed_df = pack_pieces(
        with_conflicting_columns(tokenize_into_chunks(df, load_training_encoder(), 4)),
        4,
    )
    assert validated_sequence_lengths(packed_df, 4) == [4, 4]
    assert_conflicting_columns_preserved(packed_df)


def test_handles_empty_table_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(
            tokenize_into_chunks(corpus(spark, []), load_training_encoder(), 8), 8
        ).collect()
        == []
    )
    for length in (None, 0, 9):
        with pytest.raises(ValueError, match="from 1 to 8"):
            pack_pieces(
                create_literal_table(spark, [(length,)], "length int"), 8, order=()
            )


def test_sample_corpus_matches_reference_tokenizer_with_minimal_padding(
    spark, data_dir, sample_texts
):
    result = packed_pieces(spark, data_dir)
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint>"
    )
    expected = []
    for doc_id, text in sample_texts.items():
        ids = encode_to_bytes(text)
        chunks = [
            ids[start : start + 4 * 4096] for start in range(0, len(ids), 4 * 4096)
        ]
        expected += [
            (doc_id, i, 4096 * i, len(chunk) // 4, zlib.crc32(chunk))
            for i, chunk in enumerate(chunks)
        ]
    assert collect_sorted_rows(result.drop("sequence_id", "offset")) == expected
    min_sequences = result.agg(ceil(F.sum("length") / 4096)).first()[0]
    assert len(validated_sequence_lengths(result, 4096)) <= 1.001 * min_sequences + 1
