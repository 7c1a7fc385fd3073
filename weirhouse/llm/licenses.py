"""Detect license notices and texts anywhere in a document, even if they are reformatted or slightly reworded.

A text's word shingles are scanned in sliding windows with 50% overlap, and templates are split into fragments of half a
window, so any fragment that occurs is fully contained in some window. This gives a lower bound on their Jaccard
similarity, and each fragment is indexed under the widest MinHash bands that keep its false negative probability within
a small configured limit. Candidates retrieved by the windows' bands are then verified by exact containment: the
fraction of the template's shingles that the text has at that position.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from weirhouse.functions.columns import ColumnOrName
from weirhouse.llm.arrays import Ragged, apply_text_udf, ranges, prefix_sums
from weirhouse.llm.license_templates import TEMPLATES
from weirhouse.llm.shingles import (
    ASCII_LETTERS_AND_DIGITS,
    generate_permutations,
    hash_shingles,
    split_words,
)

_MATCHES_SCHEMA = (
    "array<struct<license: string, start: bigint, length: bigint, containment: double>>"
)
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int64(),
        "length": pa.int64(),
        "containment": pa.float64(),
    }
)

# Maximum span of a match, as a multiple of the template's length.
_MAX_SPAN_RATIO = 1.25

# Number of low bits of a band hash that are checked against a bitmap before the full hash is looked up.
_PREFILTER_BITS = 16


@dataclass(frozen=True)
class LicenseSearchConfig:
    """Shingling, MinHash and match threshold settings for license detection.

    A text matches a template if one span contains at least the ``containment`` fraction of the template's shingles of
    ``width`` words. Windows start every ``stride`` shingles and get ``minima`` MinHash values, in bands of at most
    ``max_rows`` rows. A fragment that meets the threshold is missed with probability at most ``miss_chance``.
    """

    width: int = 3
    containment: float = 0.85
    stride: int = 8
    minima: int = 240
    max_rows: int = 2
    miss_chance: float = 1e-6

    def rows_per_band(self, shingles: int) -> int:
        """Return the most rows per band that satisfy ``miss_chance`` for a fragment of this many distinct shingles."""
        min_overlap = math.ceil(self.containment * shingles)
        similarity = min_overlap / (2 * self.stride + shingles - min_overlap)
        for rows in range(self.max_rows, 0, -1):
            if (1 - similarity**rows) ** (self.minima // rows) <= self.miss_chance:
                return rows
        raise ValueError(
            f"{self.minima} minima are too few to find a template of {shingles} shingles reliably."
        )


class _Match(NamedTuple):
    merit: int
    license: str
    first_word: int
    last_word: int
    containment: float


class LicenseScanner:
    """A MinHash LSH index over ``templates``, each a pair of a license name and an excerpt of its text."""

    def __init__(
        self,
        templates: Iterable[tuple[str, str]] = TEMPLATES,
        search: LicenseSearchConfig = LicenseSearchConfig(),
    ) -> None:
        self._search = search
        self._names, template_texts = zip(*templates, strict=True)
        words = split_words(pa.array(template_texts), ASCII_LETTERS_AND_DIGITS).hashes
        if words.lengths.min() < search.width:
            raise ValueError(f"Every template needs at least {search.width} words.")
        shingles = hash_shingles(words, search.width)
        self._sets = [set(template_shingles.tolist()) for template_shingles in shingles]
        self._spans = [int(_MAX_SPAN_RATIO * length) for length in shingles.lengths]

        template_ids, starts = _block_starts(shingles, search.stride)
        starts = np.minimum(
            starts, np.maximum(shingles.lengths[template_ids] - search.stride, 0)
        )
        fragments = _build_blocks(shingles, template_ids, starts, search.stride)
        widths = np.array(
            [
                search.rows_per_band(len(set(fragment)))
                for fragment in fragments.T.tolist()
            ]
        )
        self._band_widths = sorted(set(widths.tolist()))
        self._tables = []
        for rows, hashes in self._bands(self._minima(fragments)):
            table = defaultdict(set)
            for band_hash, template_id in zip(
                hashes[widths == rows].tolist(),
                template_ids[widths == rows].tolist(),
                strict=True,
            ):
                table[band_hash].add(template_id)
            self._tables.append(dict(table))

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the list of license matches for each text."""
        words = split_words(texts, ASCII_LETTERS_AND_DIGITS)
        shingles = hash_shingles(words.hashes, self._search.width)
        matches_by_text = defaultdict(set)
        for text_id, start, template_id in self._retrieve(shingles):
            for match in self._verify(shingles[text_id], start, template_id):
                matches_by_text[text_id].add(match)
        results = [[] for _ in range(len(texts))]
        for text_id, matches in matches_by_text.items():
            is_char_start = (
                np.frombuffer(texts[text_id].as_buffer(), np.uint8) >> 6 != 0b10
            )
            char_offsets = prefix_sums(is_char_start)
            for match in _remove_overlapping_matches(matches):
                start, stop = char_offsets[
                    list(words.byte_span(text_id, match.first_word, match.last_word))
                ]
                results[text_id].append(
                    (match.license, start, stop - start, match.containment)
                )
        return pa.array(results, pa.list_(_MATCH_TYPE))

    def _retrieve(self, shingles: Ragged) -> set[tuple[int, int, int]]:
        """Return (text index, window start, template index) for each window and template that share a band."""
        text_ids, starts = _block_starts(shingles, self._search.stride)
        blocks = _build_blocks(shingles, text_ids, starts, self._search.stride)
        candidates = set()
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        window_minhashes = _merge_adjacent_minima(self._minima(blocks), text_ids)
        for table, (_, hashes) in zip(
            self._tables, self._bands(window_minhashes), strict=True
        ):
            indexed_hashes = np.fromiter(table, np.uint32, len(table))
            prefilter[:] = False
            prefilter[indexed_hashes % len(prefilter)] = True
            prefilter_hits = np.flatnonzero(prefilter.take(hashes % len(prefilter)))
            for window, band_hash in zip(
                prefilter_hits.tolist(), hashes[prefilter_hits].tolist(), strict=True
            ):
                if band_hash in table:
                    candidates.update(
                        (int(text_ids[window]), int(starts[window]), template_id)
                        for template_id in table[band_hash]
                    )
        return candidates

    def _minima(self, blocks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the MinHash value of each block, one permutation at a time."""
        permuted = np.empty_like(blocks)
        for multiplier, increment in np.array(
            generate_permutations(self._search.minima)
        ).astype(np.uint32):
            np.multiply(blocks, multiplier, out=permuted)
            permuted += increment
            yield permuted.min(axis=0)

    def _bands(
        self, minhashes: Iterable[np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the row count and hashes of every band of every width in use, in a deterministic order."""
        band_sums = dict.fromkeys(self._band_widths, 0)
        for count, values in enumerate(minhashes, start=1):
            for rows in self._band_widths:
                band_sums[rows] = band_sums[rows] + values
                if count % rows == 0:
                    yield rows, band_sums[rows]
                    band_sums[rows] = 0

    def _verify(
        self, shingles: np.ndarray, window_start: int, template_id: int
    ) -> Iterator[_Match]:
        """Yield the minimal spans around a window that meet the containment threshold for the template."""
        template_shingles = self._sets[template_id]
        max_span = self._spans[template_id]
        context_start = max(window_start - max_span, 0)
        context = shingles[
            context_start : window_start + 2 * self._search.stride + max_span
        ].tolist()
        hits = [
            (position, shingle)
            for position, shingle in enumerate(context, context_start)
            if shingle in template_shingles
        ]
        span_counts, left = Counter(), 0
        for position, shingle in hits:
            span_counts[shingle] += 1
            while (
                hits[left][0] <= position - max_span or span_counts[hits[left][1]] > 1
            ):
                span_counts -= Counter([hits[left][1]])
                left += 1
            if (
                containment := len(span_counts) / len(template_shingles)
            ) >= self._search.containment:
                score = 2 * len(span_counts) - len(template_shingles)
                last_word = position + self._search.width - 1
                yield _Match(
                    score,
                    self._names[template_id],
                    hits[left][0],
                    last_word,
                    containment,
                )


def find_license_matches(
    scanner: LicenseScanner, text: ColumnOrName = "text"
) -> Column:
    """Return all matches in a text, in order: ``license``, zero-based ``start``, ``length`` and ``containment``.

    Offsets are in code points. Case, punctuation, line breaks and non-ASCII characters are ignored. When matches
    overlap, as with two versions of a license, the one with the highest score (matched minus missing shingles) is kept,
    with ties broken by name. Null and empty texts have no matches. Texts are scanned independently, with no shuffle.
    """
    return apply_text_udf(scanner.scan, _MATCHES_SCHEMA, text)


def _block_starts(shingles: Ragged, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the list index and the offset within that list of every ``stride``-th shingle."""
    counts = -(-shingles.lengths // stride)
    return np.repeat(np.arange(len(shingles)), counts), stride * ranges(0, counts)


def _build_blocks(
    shingles: Ragged, list_ids: np.ndarray, starts: np.ndarray, size: int
) -> np.ndarray:
    """Build a column of ``size`` 32-bit shingles per start. A list's last block is padded with its last shingle."""
    indices = shingles.offsets[list_ids] + starts + np.arange(size)[:, None]
    return shingles.values.astype(np.uint32)[
        np.minimum(indices, shingles.offsets[list_ids + 1] - 1)
    ]


def _merge_adjacent_minima(
    minhashes: Iterable[np.ndarray], text_ids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each window's MinHash values by merging each block with the next block of the same text."""
    boundary_mask = np.where(
        text_ids[1:] != text_ids[:-1], np.iinfo(np.uint32).max, 0
    ).astype(np.uint32)
    for values in minhashes:
        np.minimum(values[:-1], values[1:] | boundary_mask, out=values[:-1])
        yield values


def _remove_overlapping_matches(matches: Iterable[_Match]) -> list[_Match]:
    selected, covered_words = [], set()
    for match in sorted(
        matches,
        key=lambda match: (
            -match.merit,
            match.license,
            match.first_word,
            match.last_word,
        ),
    ):
        words = range(match.first_word, match.last_word + 1)
        if covered_words.isdisjoint(words):
            covered_words.update(words)
            selected.append(match)
    return sorted(selected, key=lambda match: match.first_word)
