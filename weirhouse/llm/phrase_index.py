"""A positional inverted index over a corpus, supporting exact and approximate phrase search with SQL functions only.

The index is partitioned by document, as in a search engine: each task writes the postings of its own documents, sorted
by term. Building it therefore needs no shuffle, and even the most frequent term is spread across all of its files.

A search reads only the postings of each phrase's rarest terms. These posting lists are shifted by their offsets in the
phrase and intersected, and the few resulting candidate positions are then verified against the document's words.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    exists,
    explode,
    expr,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from weirhouse.functions.columns import ColumnOrName, as_column
from weirhouse.llm.tables import join_lookup, bind_once
from weirhouse.operators.combine import join_skewed
from weirhouse.plans.workspace import materialise, new_step_dir

# A word is a run of ASCII letters, digits and non-ASCII characters. Java's regex engine uses a lookup table only if the
# separators are listed individually; with ranges, tokenizing is many times slower.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]++"

_POSTINGS_SCHEMA = "term bigint, document bigint, position int"

# Phrase tables larger than this are joined to the postings with a shuffle instead of being broadcast.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Upper bound on Spark's per-word overhead in a broadcast row, excluding the text itself.
_WORD_OVERHEAD_BYTES = 32


def tokenize(text: ColumnOrName) -> Column:
    """Split a text into words, with A to Z lowercased. Null gives an empty array."""
    return transform(_extract_raw_words(text), _ascii_lower)


def word_count(text: ColumnOrName) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return size(_extract_raw_words(text)).cast("bigint")


@dataclass(frozen=True)
class PhraseIndex:
    """An index of ``documents``, stored in ``folder`` as one posting (``term``, ``document``, ``position``) per word.

    Terms and documents are stored as hashes. A collision only adds a candidate to verify, never a false match.
    """

    documents: DataFrame
    folder: str
    doc_id: str = "doc_id"
    text: str = "text"

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        folder: str | None = None,
        *,
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> "PhraseIndex":
        """Index every word of every document into a new ``folder``, by default under the shared working directory."""
        index = cls(
            documents,
            folder or new_step_dir(documents.sparkSession, "postings"),
            doc_id,
            text,
        )
        keyed = documents.select(
            index._document_key().alias("document"), col(text).alias("text")
        )
        words = keyed.select(
            "document", posexplode(_extract_raw_words("text")).alias("position", "word")
        )
        postings = words.select(
            xxhash64(_ascii_lower(col("word"))).alias("term"), "document", "position"
        )
        postings.sortWithinPartitions("term").write.parquet(index.folder)
        return index

    @property
    def postings(self) -> DataFrame:
        """The stored postings."""
        return self.documents.sparkSession.read.schema(_POSTINGS_SCHEMA).parquet(
            self.folder
        )

    def with_matches(
        self,
        phrases: DataFrame,
        into: str = "matches",
        *,
        slop: int = 0,
        rarest: int = 2,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Add an array of matches to each document: ``label``, zero-based ``start`` word, ``length`` and ``exact``.

        ``phrases`` has a ``label`` of any type and ``words`` as returned by ``tokenize``; phrases without words match
        nothing. With ``slop``, a phrase also matches where its rarest word occurs and every other word is within
        ``slop`` positions of its expected position. The posting lists of the ``rarest`` terms are intersected; a higher
        value reads more postings and verifies fewer candidates, but never changes the result.
        """
        if slop < 0 or not 1 <= rarest <= 30:
            raise ValueError(
                "A search needs a slop of at least 0 and from 1 to 30 rarest terms."
            )
        phrases = materialise(
            phrases.select("label", "words").filter(size("words") > 0).distinct(),
            "phrases",
        )
        maybe_broadcast = (
            broadcast
            if _estimate_size_bytes(phrases) <= max_broadcast_bytes
            else lambda df: df
        )
        probes = materialise(self._probes(phrases, rarest, maybe_broadcast), "probes")
        positions = self._agreeing_places(probes, slop, maybe_broadcast).join(
            maybe_broadcast(probes.drop("terms")), "probe"
        )
        candidate = struct(
            (col("position") - col("lead")).alias("start"), "label", "words"
        )
        candidates = positions.groupBy("document").agg(
            sort_array(collect_list(candidate))
        )
        with_candidates = join_lookup(
            self.documents, self._document_key(), candidates, into
        )
        verified_matches = bind_once(
            tokenize(self.text),
            lambda words: _verify_candidates(col(into), words, slop),
        )
        return with_candidates.withColumn(
            into, when(col(into).isNotNull(), verified_matches).otherwise(array())
        )

    def _document_key(self) -> Column:
        return xxhash64(self.doc_id, self.text)

    def _probes(
        self,
        phrases: DataFrame,
        rarest: int,
        maybe_broadcast: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return each phrase's rarest ``terms``, with offsets relative to the rarest one, which is at index ``lead``.

        Overlapping phrases usually share the same ``probe``. Phrases with a word missing from the corpus are dropped.
        """
        terms = phrases.select(
            "*",
            posexplode(transform("words", lambda x: xxhash64(x))).alias(
                "offset", "term"
            ),
        )
        term_counts = (
            self.postings.join(
                maybe_broadcast(terms.select("term").distinct()), "term", "left_semi"
            )
            .groupBy("term")
            .count()
        )
        by_frequency = sort_array(
            collect_list(struct(zeroifnull("count").alias("count"), "offset", "term"))
        )
        ranked = (
            join_skewed(terms, term_counts, ["term"], "left")
            .groupBy("label", "words")
            .agg(by_frequency.alias("ranked"))
        )
        anchor = col("ranked")[0]
        probe_terms = transform(
            F.slice("ranked", 1, rarest),
            lambda entry: struct(
                entry["term"].alias("term"),
                (entry["offset"] - anchor["offset"]).alias("gap"),
            ),
        )
        anchor_offset = anchor["offset"].alias("lead")
        probes = ranked.filter(anchor["count"] > 0).select(
            "label", "words", anchor_offset, probe_terms.alias("terms")
        )
        return probes.withColumn("probe", xxhash64("terms"))

    def _agreeing_places(
        self,
        probes: DataFrame,
        slop: int,
        maybe_broadcast: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Intersect the shifted posting lists of each probe's terms, returning the positions of its rarest term."""
        probe_terms = probes.select(
            "probe",
            size("terms").alias("lists"),
            posexplode("terms").alias("list", "entry"),
        )
        tolerance = when(col("list") == 0, 0).otherwise(slop)
        shifts = sequence(col("entry.gap") - tolerance, col("entry.gap") + tolerance)
        probe_terms = probe_terms.select(
            "probe", "lists", "list", "entry.term", explode(shifts).alias("shift")
        ).distinct()
        return (
            self.postings.join(maybe_broadcast(probe_terms), "term")
            .groupBy(
                "probe",
                "lists",
                "document",
                (col("position") - col("shift")).alias("position"),
            )
            .agg(bit_or(expr("shiftleft(1, list)")).alias("seen"))
            .filter(bit_count("seen") == col("lists"))
            .select("probe", "document", "position")
        )


def _extract_raw_words(text: ColumnOrName) -> Column:
    return regexp_extract_all(coalesce(as_column(text), lit("")), lit(_WORD_PATTERN), 0)


def _ascii_lower(word: Column) -> Column:
    """Lowercase A to Z only. ``lower`` is much faster but also changes non-ASCII letters, so only ASCII words use it."""
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(word) == length(word), lower(word)).otherwise(translated)


def _estimate_size_bytes(phrases: DataFrame) -> int:
    text_bytes = octet_length(concat_ws("", col("label").cast("string"), "words"))
    return (
        phrases.agg(
            F.sum(text_bytes + _WORD_OVERHEAD_BYTES * (size("words") + 1))
        ).first()[0]
        or 0
    )


def _verify_candidates(candidates: Column, words: Column, slop: int) -> Column:
    """Verify the candidates against the document's words and return those that pass as match structs."""

    def matches_within(candidate: Column, distance: int) -> Column:
        def is_near(word: Column, offset: Column) -> Column:
            expected_position = candidate["start"] + offset
            allowed_positions = sequence(
                expected_position - distance, expected_position + distance
            )
            return exists(
                allowed_positions,
                lambda position: get(words, position).eqNullSafe(word),
            )

        return array_min(transform(candidate["words"], is_near))

    def to_match(candidate: Column) -> Column:
        return struct(
            candidate["label"].alias("label"),
            candidate["start"].alias("start"),
            size(candidate["words"]).alias("length"),
            (matches_within(candidate, 0) if slop else lit(True)).alias("exact"),
        )

    return transform(
        F.filter(candidates, lambda candidate: matches_within(candidate, slop)),
        to_match,
    )
