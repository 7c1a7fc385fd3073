import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, corpus, random_text, shingle_set
from tests.support import collect_sorted_rows
from weirhouse.llm.arrays import chunk_slices, apply_text_udf, utf8_bytes
from weirhouse.llm.shingles import compute_minhashes, build_shingle_sets, split_words


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abAB éÉ\n\t\x00\x1c ", max_size=40), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_hashing_preserves_shingle_set_intersection_sizes(texts, shingle_size):
    hashed_sets = [
        set(hashes.tolist())
        for hashes in build_shingle_sets(pa.array(texts), shingle_size)
    ]
    reference_sets = [shingle_set(text, shingle_size) for text in texts]
    assert [[len(left & right) for right in hashed_sets] for left in hashed_sets] == [
        [len(left & right) for right in reference_sets] for left in reference_sets
    ]


def test_long_word_hashes_depend_on_content_length_and_block_order():
    words = [
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
        "a" * 8,
        "a" * 8 + "\x00",
        "a" * 9,
        "a" * 999,
        "a" * 998 + "b",
    ]
    assert len(set(split_words(pa.array([" ".join(words)])).hashes.values)) == len(
        words
    )


def test_minhash_signature_is_independent_of_other_texts_in_batch():
    texts = pa.array(["", random_text(1, 50), "two words", "", random_text(2, 9), ""])
    batch_signatures = compute_minhashes(build_shingle_sets(texts, 5), 16)
    per_row_signatures = [
        compute_minhashes(build_shingle_sets(texts[row : row + 1], 5), 16)[0]
        for row in range(len(texts))
    ]
    assert np.array_equal(batch_signatures, per_row_signatures)


def test_chunks_cover_all_rows_and_stay_near_target_size():
    texts = pa.array(["x" * 40] * 10 + ["y" * 1000, None, "z"])
    chunks = chunk_slices(texts, chunk_bytes=100)
    assert [row for chunk in chunks for row in range(len(texts))[chunk]] == list(
        range(len(texts))
    )
    assert all(
        len(utf8_bytes(texts[chunk.start : chunk.stop - 1]).values) <= 100
        for chunk in chunks
    )


def test_text_udf_receives_full_texts_and_nulls_as_empty_strings(spark):
    size_col = apply_text_udf(
        lambda texts: pa.array(utf8_bytes(texts).lengths),
        "bigint",
        "text",
        chunk_bytes=8,
    )
    sizes_df = corpus(spark, EDGE_CASE_TEXTS).coalesce(1).select("doc_id", size_col)
    assert collect_sorted_rows(sizes_df) == [
        (doc_id, len((text or "").encode()))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
