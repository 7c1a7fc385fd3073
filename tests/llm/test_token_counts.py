from functools import cache
from pathlib import Path

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    corpus,
    with_conflicting_columns,
)
from tests.support import evaluate, collect_sorted_rows
from weirhouse.llm.queries import word_piece_counts
from weirhouse.llm.token_counts import WordPieceCounter, count_word_pieces
from weirhouse.llm.tokenizing import get_tokenizer_path


def count_tokens_greedily(
    word: str, initial_pieces: set[str], continuation_pieces: set[str]
) -> int:
    """Count a word's WordPiece tokens using greedy longest-prefix matching."""
    num_tokens, vocab = 0, initial_pieces
    while word:
        length = next(
            (length for length in range(len(word), 0, -1) if word[:length] in vocab), 0
        )
        if not length:
            return 1
        word, num_tokens, vocab = word[length:], num_tokens + 1, continuation_pieces
    return num_tokens


WORD_PIECE_SETS = st.sets(st.text("abé", min_size=1, max_size=5), max_size=14)


@settings(deadline=None, database=None, max_examples=400)
@given(
    WORD_PIECE_SETS,
    WORD_PIECE_SETS,
    st.sets(st.sampled_from("abé")),
    st.lists(st.text("abé", max_size=14), max_size=20),
)
def test_automaton_counts_match_greedy_tokenization(
    initial_pieces, continuation_pieces, letters, words
):
    initial_pieces, continuation_pieces = (
        initial_pieces | letters,
        continuation_pieces | letters,
    )
    counter = WordPieceCounter(initial_pieces, continuation_pieces)
    assert [counter.count(word) for word in words] == [
        count_tokens_greedily(word, initial_pieces, continuation_pieces)
        for word in words
    ]


def test_counts_tokens_with_vocabulary_file(spark, folder):
    Path(folder, "vocab.txt").write_text(
        "[UNK]\na\nabcdx\n##b\n##c\n##cdy\n##dz\n##a\n,\n", encoding="utf-8"
    )
    counter = WordPieceCounter.from_vocabulary_file(f"{folder}/vocab.txt")
    texts = [
        None,
        "",
        " \n",
        "abcdz",
        "abcdz",
        "abcd",
        "a,ab a",
        "A ##b",
        "a" * 200_000,
        "ab " * 100_000,
    ]
    assert evaluate(spark, count_word_pieces(counter, "x"), texts) == [
        0,
        0,
        0,
        4,
        4,
        1,
        5,
        4,
        200_000,
        200_000,
    ]
    assert corpus(spark, []).select(count_word_pieces(counter)).collect() == []
    assert_conflicting_columns_preserved(
        with_conflicting_columns(corpus(spark, ["a"])).withColumn(
            "n", count_word_pieces(counter)
        )
    )


def test_sample_corpus_matches_greedy_tokenization(spark, data_dir, sample_texts):
    model = SentencePieceProcessor(model_file=get_tokenizer_path("piece_bpe_32k.model"))
    pieces = {model.id_to_piece(piece_id) for piece_id in range(3 + 256, len(model))}
    continuation_pieces = {piece for piece in pieces if piece[0] != "▁"}
    initial_pieces = {piece[1:] for piece in pieces - continuation_pieces} | {
        piece for piece in continuation_pieces if len(piece) == 1
    }
    count_tokens = cache(
        lambda word: count_tokens_greedily(word, initial_pieces, continuation_pieces)
    )
    assert collect_sorted_rows(word_piece_counts(spark, data_dir)) == [
        (
            doc_id,
            sum(map(count_tokens, regex.findall(r"[\p{L}\p{N}\p{M}]+|\S", text or ""))),
        )
        for doc_id, text in sample_texts.items()
    ]
