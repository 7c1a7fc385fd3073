"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
import string
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode
from tokenizers import Tokenizer

from weirhouse.llm.arrays import (
    Ragged,
    dictionary_encode_words,
    apply_text_udf,
    ranges,
    prefix_sums,
    utf8_bytes,
)

# Token ids are serialized as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 3 * 1024 * 1024

# A task clears its cache of encoded words once the words and their ids exceed this size.
_MEMORY_BYTES = 40 * 1024 * 1024

# The tokenizer's per-call overhead exceeds the cost of encoding one word, so alphabetic words are batched.
_WORDS_PER_CALL = 200


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in a local folder, which defaults to ``TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


@dataclass
class TokenEncoder:
    """Encodes text using a tokenizer's JSON ``definition`` and an end-of-document token id.

    ``by_word`` is for tokenizers that drop whitespace, split punctuation from letters and mark the last token of a
    word, so that a word's ids do not depend on its context. Each task then caches the ids per word, which is
    several times faster.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False
    _known: tuple[pa.Array, Ragged] | None = field(default=None, init=False, repr=False)

    @classmethod
    def from_file(
        cls, path: str, end_id: int, *, by_word: bool = False
    ) -> "TokenEncoder":
        """Load a local ``tokenizers`` file. Its contents are shipped with tasks, so executors do not need the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return each text's token ids without special tokens, followed by ``end_id``."""
        ids = (
            self._encode_by_word(texts)
            if self.by_word
            else self._encode_each(texts.to_pylist())
        )
        return Ragged(
            np.insert(ids.values, ids.offsets[1:], self.end_id),
            ids.offsets + np.arange(len(ids) + 1),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ends_a_word(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            raise ValueError(
                "This tokenizer does not mark the ends of words, so it cannot encode by word."
            )
        is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        is_word_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        return is_word_end

    def _encode_each(self, texts: Sequence[str]) -> Ragged:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids = pa.array(
            (encoding.ids for encoding in encodings),
            pa.list_(pa.uint32()),
            size=len(texts),
        )
        return Ragged(ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64))

    def _encode_plain_words(self, words: Sequence[str]) -> Ragged:
        ids = self._encode_each([" ".join(words)]).values
        end_offsets = np.flatnonzero(self._ends_a_word[ids]) + 1
        return (
            Ragged(ids, np.append(0, end_offsets))
            if len(end_offsets) == len(words)
            else self._encode_each(words)
        )

    def _encode_words(self, words: pa.Array) -> Ragged:
        is_alpha, words = (
            values.to_numpy(zero_copy_only=False)
            for values in (pc.utf8_is_alpha(words), words)
        )
        alpha_batches = map(
            self._encode_plain_words, batched(words[is_alpha], _WORDS_PER_CALL)
        )
        inverse_permutation = np.argsort(np.argsort(is_alpha, kind="stable"))
        return _concat_ragged(
            [self._encode_each(words[~is_alpha]), *alpha_batches]
        ).take(inverse_permutation)

    def _encode_by_word(self, texts: pa.Array) -> Ragged:
        word_indices, distinct_words = dictionary_encode_words(
            self._with_loose_punctuation(texts)
        )
        cached_words, cached_ids = self._known or (
            distinct_words[:0],
            _concat_ragged([]),
        )
        all_words = pa.concat_arrays([cached_words, distinct_words]).dictionary_encode()
        all_ids = _concat_ragged(
            [cached_ids, self._encode_words(all_words.dictionary[len(cached_words) :])]
        )
        cache_bytes = (
            all_words.dictionary.nbytes + all_ids.values.nbytes + all_ids.offsets.nbytes
        )
        self._known = (
            (all_words.dictionary, all_ids) if cache_bytes <= _MEMORY_BYTES else None
        )
        ids = all_ids.take(all_words.indices[len(cached_words) :].to_numpy()).take(
            word_indices.values
        )
        return Ragged(ids.values, ids.offsets[word_indices.offsets])

    def _with_loose_punctuation(self, texts: pa.Array) -> pa.Array:
        """Insert a space between a letter and following punctuation to reduce the number of distinct words.

        The tokenizer's added tokens are never split.
        """
        reserved_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        is_punctuation = bytes(
            chr(byte) in string.punctuation and chr(byte) not in reserved_chars
            for byte in range(256)
        )
        data = utf8_bytes(texts)
        positions = (
            np.flatnonzero(
                np.frombuffer(data.values[1:].tobytes().translate(is_punctuation), bool)
            )
            + 1
        )
        positions = positions[
            np.isin(data.values[positions - 1], list(string.ascii_letters.encode()))
        ]
        spaced = Ragged(
            np.insert(data.values, positions, ord(" ")),
            data.offsets + np.searchsorted(positions, data.offsets),
        )
        return _to_binary_array(spaced).view(pa.string())


def tokenize_into_chunks(
    documents: DataFrame,
    encoder: TokenEncoder,
    max_length: int,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per token chunk with ``doc_id``, zero-based ``piece``, ``start``, ``length`` and binary ``ids``.

    Only documents longer than ``max_length`` are split, and only their last chunk can be shorter. A null or empty text
    yields one chunk containing just the end id. Rows with null or duplicate document ids are encoded like any others.
    """

    def encode_chunks(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        chunk_counts = -(-ids.lengths // max_length)
        chunk_starts = np.repeat(ids.offsets[:-1], chunk_counts) + max_length * ranges(
            0, chunk_counts
        )
        chunks = _to_binary_array(
            Ragged(ids.values, np.append(chunk_starts, ids.offsets[-1]))
        )
        return pa.ListArray.from_arrays(
            prefix_sums(chunk_counts).astype(np.int32), chunks
        )

    chunks = apply_text_udf(
        encode_chunks, "array<binary>", text, chunk_bytes=_CHUNK_BYTES
    )
    encoded_df = documents.select(col(doc_id).alias("doc_id"), chunks.alias("pieces"))
    return encoded_df.select(
        "doc_id", posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("bigint") * max_length).alias("start"),
        expr(f"length(ids) div {ID_TYPE.itemsize}").alias("length"),
        "ids",
    )


def _concat_ragged(parts: Sequence[Ragged]) -> Ragged:
    values = np.concatenate([np.empty(0, ID_TYPE), *(part.values for part in parts)])
    return Ragged(
        values, np.cumsum(np.concatenate([[0], *(part.lengths for part in parts)]))
    )


def _to_binary_array(ragged: Ragged) -> pa.Array:
    offsets = (ragged.offsets * ragged.values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(ragged),
        [None, pa.py_buffer(offsets), pa.py_buffer(ragged.values)],
    )
