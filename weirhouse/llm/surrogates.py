"""Pseudonymize PII with format-preserving surrogates, using only Spark SQL functions.

The text stays realistic: a card number becomes a valid card number, and a Cyrillic female name becomes another one.
The mapping is consistent: all mentions of an entity across the corpus get the same surrogate, and no two entities share
one. Surrogates are derived from a secret key, so they cannot be reversed by a dictionary attack without it.
"""

import hmac
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    crc32,
    element_at,
    explode,
    format_string,
    left,
    length,
    lit,
    lower,
    lpad,
    min_by,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    sort_array,
    split,
    str_to_map,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from weirhouse.functions.columns import unique_column_name
from weirhouse.llm import entities
from weirhouse.llm.tables import join_lookup, bind_once, materialize_result
from weirhouse.operators.combine import join_skewed, union_by_name
from weirhouse.plans.workspace import materialise

# Maps from a regex character class to its replacement alphabet. The first matching class is used.
_DIGITS = {r"\d": "0123456789"}
_HEX_DIGITS = {**_DIGITS, "[a-f]": "abcdef"}
_LATIN_CONSONANTS = "bcdfghjklmnprstvwz"
_LETTERS_AND_DIGITS = {
    **_DIGITS,
    "[aeiouà-æè-ïò-öù-ü]": "aeiou",
    r"\p{IsLatin}": _LATIN_CONSONANTS,
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδκλμνπρτφχ",
    r"\p{IsArmenian}": "աբգդեիլկմնոստր",
    r"\p{IsGeorgian}": "აბგდეიკლმნორს",
    r"\p{IsHebrew}": "אבגדהוילמנרשת",
    r"\p{IsArabic}": "ابتحدرسعلمنوي",
    r"[\p{IsDevanagari}&&\p{L}]": "कगजतदनपबमरलवस",
    r"[\p{IsThai}&&\p{L}]": "กคชดตทนบพมรลวส",
    r"\p{IsHan}": "安东芳国海华建金林明平山文云",
    r"\p{IsHiragana}": "あかきこさしたとなはまみゆり",
    r"\p{IsKatakana}": "アカキコサシタトナハマミユリ",
    r"\p{IsHangul}": "경미민서성수영우은정준지현호",
    r"\p{L}": _LATIN_CONSONANTS,
}

# Parts of the original that a surrogate preserves, because they indicate type or gender without identifying anyone.
_PRESERVED_SECRET_PREFIX = r"^(?:akia|gh[pousr]_)"
_PRESERVED_NAME_SUFFIX = r"(?<=..)(?:[ое]ва?|ина?|ск(?:ий|ая)|ος|ης|ας|ου|sk[ia]|ová|dóttir|sson|[ao]|[ая]|[αη])$"
_PRESERVED_EMAIL_SUFFIX = r"\.\p{L}+$"
_PRESERVED_STREET_SUFFIX = r" \p{L}+$"

# Number of candidates generated in each pass for every entity that has no surrogate yet.
_CANDIDATES_PER_PASS = (1, 8, 64, 64)


def replace_entities(
    documents: DataFrame, key: str, *, text: str = "text", kinds_into: str | None = None
) -> DataFrame:
    """Replace the PII and credentials in the ``text`` column with surrogates.

    Covers names; street, email, IP and MAC addresses; and phone, card, bank account and national ID numbers.

    A surrogate preserves the mention's case and separators. It differs from the original and from every other entity
    in the corpus, except that common given names are permuted within their script and gender. If a format is so short
    that no unused value remains, the surrogate is a tag such as ``[name-3fa9...]``. ``kinds_into`` names an output
    column listing the kinds of each row's mentions, in order. The key appears in the query plan, so treat Spark's logs
    as being as sensitive as the data.

    All rows are returned with their other columns unchanged, and identical texts get identical output. Null, empty and
    entity-free texts are left as is, and long texts are scanned in full. Empty input returns no rows.
    """
    changes_col = unique_column_name(documents, "changes")
    replacements_df = materialize_result(
        lambda: _build_replacements(documents, key, text), "changes"
    )
    # Only texts that contain entities are joined to their replacements, so the rest avoid a shuffle.
    is_affected = entities.has_entities(col(text))
    changes = col(changes_col)
    affected_df = join_lookup(
        documents.filter(is_affected),
        _text_key(col(text)),
        replacements_df,
        changes_col,
    )
    segments = split(col(text), entities.build_mention_pattern(changes["names"]))
    rewritten_df = affected_df.withColumn(
        text, _interleave(segments, changes["replacements"])
    )
    extra_columns = (
        {kinds_into: coalesce(changes["kinds"], array())} if kinds_into else {}
    )
    return (
        union_by_name([rewritten_df, documents.filter(~is_affected)])
        .withColumns(extra_columns)
        .drop(changes_col)
    )


def assign_surrogates(entities_df: DataFrame, key: str) -> DataFrame:
    """Assign a ``surrogate`` to each distinct (``kind``, ``identity``) pair.

    In each pass, an entity claims its first candidate that is neither an original value nor already assigned. On a
    collision, the entity that sorts first gets the value and the others retry in the next pass.
    """
    entities_df = materialise(
        entities_df.select("kind", "identity").distinct(), "entities"
    )
    mapped_name = when(
        col("kind") == "name",
        try_element_at(_build_given_name_map(key), col("identity")),
    )
    assigned_dfs = [
        entities_df.withColumn("surrogate", mapped_name).filter(
            col("surrogate").isNotNull()
        )
    ]
    pending_df = entities_df.filter(mapped_name.isNull())
    for attempt, num_candidates in enumerate(_CANDIDATES_PER_PASS):
        reserved_df = union_by_name(
            [entities_df.withColumn("surrogate", col("identity")), *assigned_dfs]
        ).select("surrogate")
        assigned_dfs.append(
            materialise(
                _claim_surrogates(
                    pending_df,
                    reserved_df,
                    _derive_subkey(key, f"pass {attempt}"),
                    num_candidates,
                ),
                "surrogates",
            )
        )
        pending_df = materialise(
            pending_df.join(assigned_dfs[-1], ["kind", "identity"], "left_anti"),
            "waiting",
        )
        if pending_df.isEmpty():
            break
    digest = _derive_seed(_derive_subkey(key, "tag"), lit(0)).substr(1, 32)
    return union_by_name(
        [
            *assigned_dfs,
            pending_df.withColumn(
                "surrogate", format_string("[%s-%s]", "kind", digest)
            ),
        ]
    )


def _text_key(text: Column) -> Column:
    return struct(xxhash64(text).alias("hash"), crc32(text).alias("check"))


def _build_replacements(documents: DataFrame, key: str, text_col: str) -> DataFrame:
    """Return the name words, mention kinds and replacements for each distinct text that contains entities."""
    texts_df = documents.select(col(text_col).alias("text")).filter(
        entities.has_entities(col("text"))
    )
    keyed_df = texts_df.withColumns(
        {
            "key": _text_key(col("text")),
            "names": entities.extract_name_words(col("text")),
        }
    )
    matches = regexp_extract_all(
        "text", entities.build_mention_pattern(col("names")), 0
    )
    extracted_df = materialise(
        keyed_df.select("key", "names", matches.alias("mentions")).dropDuplicates(
            ["key"]
        ),
        "mentions",
    )

    mentions_df = (
        extracted_df.select("key", posexplode("mentions").alias("place", "mention"))
        .withColumn("kind", entities.classify_mention(col("mention")))
        .withColumn("identity", entities.normalize_mention(col("mention"), col("kind")))
    )
    joined_df = join_skewed(
        mentions_df, assign_surrogates(mentions_df, key), ["kind", "identity"]
    )
    replacement = _match_mention_format(
        col("mention"), col("surrogate"), col("kind")
    ).alias("replacement")
    sorted_replacements = sort_array(collect_list(struct("place", "kind", replacement)))
    grouped_df = joined_df.groupBy("key").agg(sorted_replacements.alias("all"))
    changes = struct(
        "names",
        col("all.kind").alias("kinds"),
        col("all.replacement").alias("replacements"),
    )
    return grouped_df.join(extracted_df, "key").select("key", changes)


def _claim_surrogates(
    pending_df: DataFrame, reserved_df: DataFrame, key: str, num_candidates: int
) -> DataFrame:
    exploded_df = pending_df.withColumn(
        "draw", explode(sequence(lit(1), lit(num_candidates)))
    )
    candidate = bind_once(
        _derive_seed(key, col("draw")),
        lambda seed: _generate_surrogate(col("kind"), col("identity"), seed),
    )
    available_df = materialise(
        exploded_df.withColumn("surrogate", candidate), "draws"
    ).join(reserved_df, "surrogate", "left_anti")
    claims_df = available_df.groupBy("kind", "identity").agg(
        min_by("surrogate", "draw").alias("surrogate")
    )
    resolved_df = claims_df.groupBy("surrogate").agg(
        F.min(struct("kind", "identity")).alias("winner")
    )
    return resolved_df.select("winner.*", "surrogate")


def _derive_subkey(key: str, purpose: str) -> str:
    return hmac.digest(key.encode(), purpose.encode(), "sha256").hex()


def _derive_seed(key: str, candidate_index: Column) -> Column:
    return sha2(concat_ws("\n", lit(key), candidate_index, "kind", "identity"), 256)


def _build_given_name_map(key: str) -> Column:
    """Map each common given name to another of the same script and gender, using a keyed cyclic permutation."""
    entries = []
    for names in entities.GIVEN_NAMES.values():
        shuffled = sorted(
            (name.lower() for name in names), key=lambda name: _derive_subkey(key, name)
        )
        entries += (
            f"{name}:{successor}"
            for name, successor in zip(
                shuffled, [*shuffled[1:], shuffled[0]], strict=True
            )
        )
    return str_to_map(lit(",".join(entries)))


def _generate_surrogate(kind: Column, identity: Column, seed: Column) -> Column:
    """Generate a pseudo-random identity of the same kind and format."""
    is_hex = identity.rlike("^[0-9a-f-]++$")
    number = _randomize_characters(identity, seed, _DIGITS, start="^.")
    account = _randomize_characters(identity, seed, _LETTERS_AND_DIGITS, start="^..")
    street = _randomize_characters(
        identity, seed, _LETTERS_AND_DIGITS, start="^.", end=_PRESERVED_STREET_SUFFIX
    )
    return (
        when(kind == "card", bind_once(number, _with_luhn_check_digit))
        .when(entities.is_numeric_kind(kind), number)
        .when(kind == "iban", bind_once(account, _with_iban_check_digits))
        .when(kind == "street_address", street)
        .when(
            (kind == "ip_address") & identity.contains(":"),
            _randomize_characters(identity, seed, _HEX_DIGITS, start="^.{4}"),
        )
        .when(kind == "ip_address", _generate_ipv4_address(identity, seed))
        .when(
            kind == "email",
            _randomize_characters(
                identity, seed, _LETTERS_AND_DIGITS, end=_PRESERVED_EMAIL_SUFFIX
            ),
        )
        .when(
            kind == "name",
            _randomize_characters(
                identity, seed, _LETTERS_AND_DIGITS, end=_PRESERVED_NAME_SUFFIX
            ),
        )
        .when(is_hex, _randomize_characters(identity, seed, _HEX_DIGITS))
        .otherwise(
            _randomize_characters(
                identity, seed, _LETTERS_AND_DIGITS, start=_PRESERVED_SECRET_PREFIX
            )
        )
    )


def _randomize_characters(
    value: Column,
    seed: Column,
    alphabets: Mapping[str, str],
    *,
    start: str = "^",
    end: str = "$",
) -> Column:
    """Replace each character with a random one of its class, preserving the ``start`` and ``end`` regex matches."""

    def replace_char(char: Column, index: Column) -> Column:
        candidates = (
            when(
                char.rlike(pattern),
                substring(
                    lit(alphabet), _seeded_random_int(seed, index, len(alphabet)) + 1, 1
                ),
            )
            for pattern, alphabet in alphabets.items()
        )
        return coalesce(*candidates, char)

    middle = transform(
        split(regexp_replace(value, f"{start}|{end}", ""), ""), replace_char
    )
    return concat_ws(
        "", regexp_extract(value, start, 0), middle, regexp_extract(value, end, 0)
    )


def _seeded_random_int(seed: Column, index: Column, num_values: Column | int) -> Column:
    return pmod(xxhash64(seed, index), num_values).cast("int")


def _generate_ipv4_address(address: Column, seed: Column) -> Column:
    """Generate an IPv4 address in which each octet has the same number of digits as in ``address``."""

    def randomize_octet(octet: Column, index: Column) -> Column:
        min_value, num_values = (
            element_at(lit(by_length), length(octet))
            for by_length in ([1, 10, 100], [9, 90, 155])
        )
        return (min_value + _seeded_random_int(seed, index, num_values)).cast("string")

    return array_join(transform(split(address, r"\."), randomize_octet), ".")


def _with_luhn_check_digit(number: Column) -> Column:
    """Replace the last digit of ``number`` with its Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (2 - index % 2)
        return when(value > 9, value - 9).otherwise(value)

    payload = left(number, length(number) - 1)
    total = aggregate(
        transform(split(reverse(payload), ""), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )
    return concat(payload, pmod(-total, 10).cast("string"))


def _with_iban_check_digits(account: Column) -> Column:
    """Recompute the two mod-97 check digits that follow the country code of an IBAN."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    country_code = left(account, lit(2))
    bban = substr(account, lit(5))
    remainder = aggregate(
        split(concat(bban, country_code, lit("00")), ""), lit(0), update_remainder
    )
    return concat(country_code, lpad((98 - remainder).cast("string"), 2, "0"), bban)


def _match_mention_format(mention: Column, surrogate: Column, kind: Column) -> Column:
    """Format the surrogate to match the mention's country code, separators and case, as applicable."""
    digits = regexp_replace(mention, r"\D", "")
    country_code = left(digits, length(digits) - length(surrogate))
    formatted_number = _interleave(
        split(mention, r"\d"), split(concat(country_code, surrogate), "")
    )
    with_separators = _interleave(split(mention, r"\w"), split(surrogate, ""))
    formatted_text = when(
        entities.is_alphanumeric_kind(kind), with_separators
    ).otherwise(surrogate)
    cased_chars = zip_with(
        split(mention, ""),
        split(formatted_text, ""),
        lambda old, new: when(old != lower(old), upper(new)).otherwise(new),
    )
    return (
        when(surrogate.startswith("["), surrogate)
        .when(entities.is_numeric_kind(kind), formatted_number)
        .when(mention == upper(mention), upper(formatted_text))
        .otherwise(array_join(cased_chars, ""))
    )


def _interleave(segments: Column, inserts: Column) -> Column:
    """Interleave two string arrays into one string. ``segments`` has one more element than ``inserts``."""
    return array_join(
        zip_with(
            segments, inserts, lambda segment, insert: concat_ws("", segment, insert)
        ),
        "",
    )
