"""Compute word hashes, shingle hashes and MinHash signatures for a batch of texts, using 64-bit hashing in NumPy."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirhouse.llm.arrays import Ragged, ranges, prefix_sums, utf8_bytes

# Translation tables that mark which bytes are word characters.
NOT_WHITE_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ASCII_LETTERS_AND_DIGITS = bytes(bytes([byte]).isalnum() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

# Appended to each text to terminate its last word and keep 8-byte reads from any offset in a word in bounds.
_PADDING = " " * 8


@dataclass(frozen=True)
class HashedWords:
    """The word hashes of each text, with the byte offsets of the words and texts within the batch."""

    hashes: Ragged
    starts: np.ndarray
    stops: np.ndarray
    text_starts: np.ndarray

    def byte_span(
        self, text_index: int, first_word: int, last_word: int
    ) -> tuple[int, int]:
        """Return the UTF-8 byte offsets, within a text, of the start of ``first_word`` and the end of ``last_word``."""
        word_offset = self.hashes.offsets[text_index]
        text_start = self.text_starts[text_index]
        return int(self.starts[word_offset + first_word] - text_start), int(
            self.stops[word_offset + last_word] - text_start
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def split_words(texts: pa.Array, word_bytes: bytes = NOT_WHITE_SPACE) -> HashedWords:
    """Lowercase ASCII letters, split each text into runs of ``word_bytes`` and hash each word."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), _PADDING, "")
    text_bytes = utf8_bytes(pc.ascii_lower(padded))
    data = text_bytes.values.tobytes()
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data.translate(word_bytes), bool), prepend=False)
    )
    starts = boundaries[::2].copy()
    stops = boundaries[1::2].copy()
    hashes = Ragged(
        _hash_spans(data, starts, stops), np.searchsorted(starts, text_bytes.offsets)
    )
    return HashedWords(hashes, starts, stops, text_bytes.offsets)


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash every window of ``width`` words, in order. A non-empty text with fewer words yields one shingle."""
    lengths = words.lengths
    starts = words.offsets[:-1] + np.arange(len(words)) * width
    size = len(words.values) + len(words) * width
    padded = np.zeros(size + width, np.uint64)
    padded[ranges(starts, lengths)] = words.values
    combined = padded[:size].copy()
    for offset in range(1, width):
        combined *= _GOLDEN_RATIO_64
        combined += padded[offset : offset + size]
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    return Ragged(mix64(combined[ranges(starts, counts)]), prefix_sums(counts))


def distinct(lists: Ragged) -> Ragged:
    """Sort each list in ascending order and remove duplicates."""
    values = lists.values.copy()
    for row in Ragged(values, lists.offsets):
        row.sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[lists.offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return Ragged(
        values[unique_indices], np.searchsorted(unique_indices, lists.offsets)
    )


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the distinct shingle hashes of each text, splitting words on whitespace."""
    return distinct(hash_shingles(split_words(texts).hashes, width))


def generate_permutations(count: int) -> list[tuple[np.uint64, np.uint64]]:
    """Generate deterministic (odd multiplier, addend) pairs for the multiply-add-shift universal hash family."""
    coefficients = mix64(
        np.arange(1, 2 * count + 1, dtype=np.uint64) * _GOLDEN_RATIO_64
    )
    return list(zip(coefficients[::2] | 1, coefficients[1::2], strict=True))


def compute_minhashes(shingles: Ragged, num_permutations: int) -> np.ndarray:
    """Compute a uint32 MinHash signature per list. An empty list gets the maximum value in every position."""
    non_empty = shingles.lengths > 0
    starts = shingles.offsets[:-1][non_empty]
    min_hashes = np.empty((num_permutations, len(starts)), np.uint64)
    permuted = np.empty_like(shingles.values)
    for row, (multiplier, addend) in zip(
        min_hashes, generate_permutations(num_permutations), strict=True
    ):
        np.multiply(shingles.values, multiplier, out=permuted)
        permuted += addend
        np.minimum.reduceat(permuted, starts, out=row)
    signatures = np.full(
        (len(shingles), num_permutations), np.iinfo(np.uint32).max, np.uint32
    )
    signatures[non_empty] = min_hashes.T >> 32
    return signatures


def hash_bands(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of ``rows_per_band`` consecutive signature values, seeded with the band index."""
    hashes = (
        np.arange(1, signatures.shape[1] // rows_per_band + 1, dtype=np.uint64)
        * _GOLDEN_RATIO_64
    )
    for row in range(rows_per_band):
        hashes = mix64(hashes + signatures[:, row::rows_per_band])
    return hashes


def _hash_spans(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash all spans in one vectorized pass over 8-byte blocks, so the cost is linear in their total length."""
    lengths = stops - starts
    block_counts = (lengths + 7) >> 3
    block_offsets = ranges(0, block_counts) << 3
    positions = np.repeat(starts, block_counts) + block_offsets
    excess_bits = np.maximum(positions + 8 - np.repeat(stops, block_counts), 0) << 3
    unaligned_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    blocks = unaligned_view[positions] << excess_bits.view(np.uint64)
    block_hashes = mix64(blocks + block_offsets.view(np.uint64) * _GOLDEN_RATIO_64)
    return (
        Ragged(block_hashes, prefix_sums(block_counts)).sums(block_hashes)
        + lengths.view(np.uint64) * _MIX_MULTIPLIER_1
    )
