"""Column functions that detect PII and credentials in text with regular expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    coalesce,
    concat,
    concat_ws,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    right,
    sort_array,
    split,
    transform,
    upper,
    when,
)

from weirhouse.functions.columns import is_true
from weirhouse.llm.tables import bind_once

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Aisha Alice Ana Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma
        Fatima Hannah Ingrid Isabel Jane Jennifer Jessica Julia Laura Linda Lucía Maria Marie Mary Monika Nathalie
        Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "latin",
        "male",
    ): """Ahmed Andreas Antonio Carlos Charles Daniel David Diego François George Hans Jacques James
        Javier John José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Mohammed Nicolas Paul Peter Pierre Rahul
        Richard Robert Stefan Thomas William Wolfgang""".split(),
    (
        "cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "greek",
        "female",
    ): "Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης Χρήστος".split(),
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]

# Honorifics that precede a name.
_TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
)

# Street name suffixes.
_STREET_TYPES = "Avenue Ave Boulevard Blvd Drive Lane Road Rd Street St".split()

# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_NAME_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++){0,2}"
_WORD_START = r"(?<![\p{L}\p{N}_])"
_WORD_END = r"(?![\p{L}\p{N}_])"

_HEX = r"\p{XDigit}"
_IPV4 = rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"
# Match only global, private and link-local addresses with a digit, to avoid false positives on code like feed::add.
_IPV6 = (
    rf"(?={_HEX}{{4}}:)(?=[a-fA-F:]{{0,38}}+\d)(?i:[23]...|f[cd]..|fe80)"
    rf"(?:(?::{_HEX}{{1,4}}){{7}}|(?::{_HEX}{{1,4}}){{0,5}}:(?::{_HEX}{{1,4}}){{1,6}})"
)
_IBANS = [
    rf"(?:{'|'.join(codes.split())})\d\d(?: ?[0-9A-Z]){{{size - 4}}}"
    for size, codes in _IBAN_COUNTRIES.items()
]

# Regex for each entity type, in order of precedence.
_ENTITY_PATTERNS = {
    "email": r"[\p{L}\p{N}_][\p{L}\p{N}_.%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "ip_address": f"{_IPV4}|{_IPV6}",
    "mac_address": (
        rf"(?={_HEX}{{2}}[:-])(?=[a-fA-F:-]{{0,16}}+\d)(?<!\b{_HEX}{{2}}[:-])"
        rf"{_HEX}{{2}}(?:(?::{_HEX}{{2}}){{5}}|(?:-{_HEX}{{2}}){{5}})(?![:-]{_HEX}{{2}}\b)"
    ),
    "iban": rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(_IBANS)})",
    "street_address": rf"[1-9]\d{{0,4}}[A-Za-z]? (?:{_NAME_WORD} ){{1,3}}?(?:{'|'.join(_STREET_TYPES)})",
    "national_id": r"\d{3}-\d\d-\d{4}",
    "card": r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+(?=(?:[ .()-]{0,2}\d){8})\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){5,12}"
    ),
}

# A credential is a key with a well-known prefix, or a long value assigned to a name such as "token" or "password".
_PREFIXED_SECRET = r"AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}"
_ASSIGNED_SECRET = (
    r"(?=[\w+/-]{16})(?=[A-Za-z_+/-]{0,64}+\d)"
    r"""(?<=(?i:token|secret|password|key)["']? ?[=:] ?["']?)[\w+/-]++"""
)

_TITLE = rf"(?:{'|'.join(_TITLES)})\.? "
_SURNAMES = rf"(?!{_TITLE}){_NAME_WORD}(?: (?!{_TITLE}){_NAME_WORD})?"
_PERSON = rf"(?=\p{{Lu}})(?:{_TITLE}|(?:{'|'.join(ALL_GIVEN_NAMES)}) ){_SURNAMES}"
_STRUCTURED_ENTITY = "|".join(
    [*_ENTITY_PATTERNS.values(), _PREFIXED_SECRET, _ASSIGNED_SECRET]
)

# Cheap prefilters: every match of the full patterns above contains a match of the corresponding prefilter.
_STRUCTURED_ENTITY_PREFILTER = r"[0123456789@_K](?<=[\d@_]|AK)"
_PERSON_PREFILTER = rf" \p{{Lu}}(?<=\p{{Ll}} .|(?:{'|'.join(_TITLES)})\. .)"


def has_entities(text: Column) -> Column:
    """Return whether the text contains any entity; false for null. Prefilters skip the full regexes for most texts."""
    has_structured = text.rlike(_STRUCTURED_ENTITY_PREFILTER) & text.rlike(
        f"{_WORD_START}(?:{_STRUCTURED_ENTITY}){_WORD_END}"
    )
    has_person = text.rlike(_PERSON_PREFILTER) & text.rlike(
        f"{_WORD_START}{_PERSON}{_WORD_END}"
    )
    return is_true(has_structured | has_person)


def extract_name_words(text: Column) -> Column:
    """Extract the distinct words of person names, which are detected by a leading title or common given name."""
    names = regexp_extract_all(text, lit(f"{_WORD_START}{_PERSON}{_WORD_END}"), 0)
    words = transform(
        names, lambda name: split(regexp_replace(name, f"^{_TITLE}", ""), " ")
    )
    return array_distinct(flatten(words))


def build_mention_pattern(name_words: Column) -> Column:
    """Build a regex for all mentions in a text, given its ``extract_name_words``, which also match alone or in uppercase."""
    variants = bind_once(
        name_words,
        lambda words: array_union(words, transform(words, lambda word: upper(word))),
    )
    # Sort descending so that a compound name is tried before its prefix.
    alternatives = concat_ws(
        "|", lit(_STRUCTURED_ENTITY), sort_array(variants, asc=False)
    )
    return concat(lit(f"{_WORD_START}(?:"), alternatives, lit(f"){_WORD_END}"))


def classify_mention(mention: Column) -> Column:
    """Return the mention's entity type, such as ``email`` or ``iban``, falling back to ``secret`` or ``name``."""
    patterns = {**_ENTITY_PATTERNS, "secret": rf"{_PREFIXED_SECRET}|\D*+\d.*"}
    cases = (
        when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in patterns.items()
    )
    return coalesce(*cases, lit("name"))


def is_numeric_kind(kind: Column) -> Column:
    """Return whether entities of this type are identified by their digits alone, ignoring separators."""
    return kind.isin("national_id", "card", "phone")


def is_alphanumeric_kind(kind: Column) -> Column:
    """Return whether entities of this type are identified by their letters and digits alone, ignoring separators."""
    return kind.isin("iban", "mac_address")


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Return the mention's canonical form: lowercase, without grouping separators or a country calling code."""
    digits = regexp_replace(mention, r"^\+\d{1,3}(?=\D)|\D", "")
    return (
        when(kind == "phone", right(digits, lit(10)))
        .when(is_numeric_kind(kind), digits)
        .when(is_alphanumeric_kind(kind), lower(regexp_replace(mention, r"\W", "")))
        .otherwise(lower(mention))
    )
