"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

The vocabulary is a trie in which each node stores a failure link, followed when the next character does not match, and
the number of tokens emitted by following it (Song et al., "Fast WordPiece Tokenization", 2021). This avoids backtracking.
"""

from collections import deque
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from weirhouse.functions.columns import ColumnOrName
from weirhouse.llm.arrays import dictionary_encode_words, apply_text_udf

# A word is a run of letters, digits and combining marks; any other non-whitespace character is its own word.
_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+|\S"

# WordPiece vocabularies mark continuation pieces, while SentencePiece models mark word-initial pieces.
_CONTINUATION_PREFIX = "##"
_WORD_START_PREFIX = "▁"

# Trie roots for word-initial and continuation pieces, and the sentinel for a missing failure link.
_WORD_ROOT, _REST_ROOT, _NOWHERE = 0, 1, -1

_CHUNK_BYTES = 4 * 1024 * 1024


class WordPieceCounter:
    """A longest-match automaton that counts tokens using a vocabulary of word-initial and continuation pieces."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ) -> None:
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(_WORD_ROOT, piece) for piece in initial_pieces if piece
        }
        terminal_nodes |= {
            self._insert(_REST_ROOT, piece) for piece in continuation_pieces if piece
        }
        self._failure = [_NOWHERE] * len(self._children)
        self._popped = [0] * len(self._children)
        self._link(terminal_nodes)

    @classmethod
    def from_vocabulary_file(cls, path: str) -> "WordPieceCounter":
        """Build a counter from a local file with one piece per line, where ``##`` marks continuation pieces."""
        pieces = Path(path).read_text(encoding="utf-8").split("\n")
        continuation_pieces = (
            piece.removeprefix(_CONTINUATION_PREFIX)
            for piece in pieces
            if piece.startswith(_CONTINUATION_PREFIX)
        )
        return cls(
            (piece for piece in pieces if not piece.startswith(_CONTINUATION_PREFIX)),
            continuation_pieces,
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "WordPieceCounter":
        """Build a counter from a local SentencePiece model, excluding control, unknown and byte pieces."""
        model = SentencePieceProcessor(model_file=path)
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        pieces = [
            model.id_to_piece(i)
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        initial_pieces = (
            piece.removeprefix(_WORD_START_PREFIX)
            for piece in pieces
            if piece.startswith(_WORD_START_PREFIX)
        )
        continuation_pieces = [
            piece for piece in pieces if not piece.startswith(_WORD_START_PREFIX)
        ]
        # A SentencePiece model can start a word with any single character in its vocabulary.
        return cls(
            [
                *initial_pieces,
                *(piece for piece in continuation_pieces if len(piece) == 1),
            ],
            continuation_pieces,
        )

    def count(self, word: str) -> int:
        """Count a word's tokens by greedy longest match. A word that cannot be tokenized is one unknown token."""
        children = self._children
        failure_links = self._failure
        pop_counts = self._popped
        node, num_tokens = _WORD_ROOT, 0
        for char in word:
            while char not in children[node]:
                num_tokens += pop_counts[node]
                node = failure_links[node]
                if node == _NOWHERE:
                    return 1
            node = children[node][char]
        while node > _REST_ROOT:
            num_tokens += pop_counts[node]
            node = failure_links[node]
        return 1 if node == _NOWHERE else num_tokens

    def _insert(self, node: int, piece: str) -> int:
        for char in piece:
            if char not in self._children[node]:
                self._children[node][char] = len(self._children)
                self._children.append({})
            node = self._children[node][char]
        return node

    def _link(self, terminal_nodes: set[int]) -> None:
        """Compute each node's failure link and failure pop count in breadth-first order."""
        queue = deque([_WORD_ROOT, _REST_ROOT])
        while queue:
            parent = queue.popleft()
            for char, node in self._children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _REST_ROOT, 1
                    continue
                fallback = self._failure[parent]
                pop_count = self._popped[parent]
                while fallback != _NOWHERE and char not in self._children[fallback]:
                    fallback, pop_count = (
                        self._failure[fallback],
                        pop_count + self._popped[fallback],
                    )
                if fallback != _NOWHERE:
                    self._failure[node], self._popped[node] = (
                        self._children[fallback][char],
                        pop_count,
                    )


def count_word_pieces(counter: WordPieceCounter, text: ColumnOrName = "text") -> Column:
    """Count the WordPiece tokens in a text, case-sensitively and with no limit on word length.

    Null, empty and blank texts have a count of 0. Each row is processed independently, so no shuffle is needed.
    """

    def count_batch(texts: pa.Array) -> pa.Array:
        find_words = regex.compile(_WORD_PATTERN).findall
        cached_count = lru_cache(None)(counter.count)
        word_ids, dictionary = dictionary_encode_words(texts)
        counts = np.array(
            [
                sum(map(cached_count, find_words(entry)))
                for entry in dictionary.to_numpy(False)
            ],
            np.int64,
        )
        return pa.array(word_ids.sums(counts[word_ids.values]))

    return apply_text_udf(count_batch, "bigint", text, chunk_bytes=_CHUNK_BYTES)
