"""Helpers for vectorised text processing within a task, chunked to keep memory usage bounded."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from weirhouse.functions.columns import ColumnOrName, as_column

# Small enough for a chunk's intermediate arrays to fit in a CPU core's cache.
CHUNK_BYTES = 512 * 1024


@dataclass(frozen=True)
class Ragged:
    """Variable-length lists stored in one flat array: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Ragged":
        """Build a ragged array from a numeric Arrow list array without nulls."""
        return cls(
            lists.flatten().to_numpy(),
            prefix_sums(pc.list_value_length(lists).to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the parent list of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-list sum of ``weights``, which holds one integer or boolean per value."""
        return np.diff(prefix_sums(weights)[self.offsets])

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the lists at ``indices``, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged(self.values[ranges(starts, lengths)], prefix_sums(lengths))

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of ``values``, followed by the total."""
    totals = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=totals[1:])
    return totals


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated integer ranges with the given starts and lengths."""
    offsets = prefix_sums(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of each text's UTF-8 bytes."""
    _, offsets, data = (large_strings := texts.cast(pa.large_string())).buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_strings) + 1, 8 * large_strings.offset
    )
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def dictionary_encode_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split texts on ASCII whitespace and return word indices and the vocabulary, which may include an empty string."""
    words = pc.ascii_split_whitespace(texts.cast(pa.string()))
    encoded = words.flatten().dictionary_encode()
    offsets = prefix_sums(pc.list_value_length(words).to_numpy())
    return Ragged(encoded.indices.to_numpy(), offsets), encoded.dictionary


def chunk_slices(*columns: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices that each hold about ``chunk_bytes`` of text. Longer texts are never split."""
    sizes = sum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        for texts in columns
    )
    boundaries = np.flatnonzero(np.diff(prefix_sums(sizes)[:-1] // chunk_bytes)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def apply_text_udf(
    func: Callable[..., pa.Array],
    result_type: str,
    *text_cols: ColumnOrName,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives a chunk of each text column, with nulls replaced by empty strings."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in chunk_slices(*columns, chunk_bytes=chunk_bytes):
                yield func(*(column[row_slice].fill_null("") for column in columns))
        # The Python worker is reused after this task and would otherwise retain the memory Arrow has freed.
        pa.default_memory_pool().release_unused()

    # Mark the UDF as nondeterministic so Spark doesn't copy it into pushed-down filters and evaluate it twice.
    text_udf = arrow_udf(apply_in_chunks, result_type).asNondeterministic()
    return text_udf(*(as_column(text).cast("string") for text in text_cols))
