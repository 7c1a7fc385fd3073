"""Language-agnostic text statistics that distinguish prose from lists, all-caps text, symbol noise and repetition."""

import string

import numpy as np
import pyarrow as pa

from weirhouse.llm.arrays import Ragged, utf8_bytes
from weirhouse.llm.shingles import distinct, hash_shingles, split_words

# The byte classes to count. Any other byte is classified as a symbol.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t\r",
    "line_end": b"\n",
    "pause": b".,;:",
    "emphasis": b"!?",
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_NAMES = [*_BYTE_CLASSES, "symbol"]
_BYTE_CLASS_LOOKUP = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        ),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)

STATISTIC_NAMES = (
    "bytes",
    "words",
    "bytes_per_word",
    "words_per_line",
    "one_byte_word_share",
    "short_word_share",
    "long_word_share",
    "echoed_word_share",
    "distinct_word_share",
    "distinct_triple_share",
    *(f"{name}_share" for name in _BYTE_CLASS_NAMES),
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of statistics per text, in ``STATISTIC_NAMES`` order. Ratios with a zero denominator are 0."""
    data = utf8_bytes(texts)
    class_ids = Ragged(
        np.frombuffer(data.values.tobytes().translate(_BYTE_CLASS_LOOKUP), np.uint8),
        data.offsets,
    )
    class_counts = np.array(
        [np.bincount(row, minlength=len(_BYTE_CLASS_NAMES)) for row in class_ids]
    ).reshape(-1, len(_BYTE_CLASS_NAMES))

    hashed_words = split_words(texts)
    words = hashed_words.hashes
    word_lengths = hashed_words.stops - hashed_words.starts
    repeats_previous = np.zeros(len(word_lengths) + 1, bool)
    repeats_previous[1:-1] = words.values[1:] == words.values[:-1]
    repeats_previous[words.offsets] = False
    trigrams = hash_shingles(words, 3)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return _share(words.sums(values), words.lengths)

    stats = {
        "bytes": data.lengths,
        "words": words.lengths,
        "bytes_per_word": mean_per_word(word_lengths),
        "words_per_line": words.lengths
        / (class_counts[:, _BYTE_CLASS_NAMES.index("line_end")] + 1),
        "one_byte_word_share": mean_per_word(word_lengths == 1),
        "short_word_share": mean_per_word((word_lengths == 2) | (word_lengths == 3)),
        "long_word_share": mean_per_word(word_lengths > 12),
        "echoed_word_share": mean_per_word(repeats_previous[:-1]),
        "distinct_word_share": _share(distinct(words).lengths, words.lengths),
        "distinct_triple_share": _share(distinct(trigrams).lengths, trigrams.lengths),
        **{
            f"{name}_share": _share(count, data.lengths)
            for name, count in zip(_BYTE_CLASS_NAMES, class_counts.T, strict=True)
        },
    }
    return np.column_stack([stats[name] for name in STATISTIC_NAMES]).astype(np.float32)


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
