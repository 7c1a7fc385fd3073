import pyarrow as pa
import pytest
from pyspark.sql.functions import size

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    corpus,
    random_text,
    replace_words,
    with_conflicting_columns,
)
from tests.support import evaluate, collect_sorted_rows
from weirhouse.llm.license_templates import TEMPLATES
from weirhouse.llm.licenses import (
    LicenseScanner,
    LicenseSearchConfig,
    find_license_matches,
)
from weirhouse.llm.queries import document_licenses

SCANNER = LicenseScanner()


def found(texts: list[str], scanner: LicenseScanner = SCANNER) -> list[list[str]]:
    return [
        [match["license"] for match in matches]
        for matches in scanner.scan(pa.array(texts)).to_pylist()
    ]


def test_detects_every_template_at_any_window_offset():
    for name, template in TEMPLATES:
        texts = [
            f"{random_text(name, offset)} {template} {random_text(offset, offset % 3 * 20)}"
            for offset in range(17)
        ]
        assert found(texts) == [[name]] * len(texts), template


def test_detects_reformatted_and_reworded_license_but_not_truncated_license():
    mit_text = max((template for name, template in TEMPLATES if name == "MIT"), key=len)
    comment_block = (
        mit_text.upper()
        .replace("\n", "\n * ")
        .replace("PERSON OBTAINING", "PERSON OR COMPANY OBTAINING")
    )
    [[match], truncated_matches] = SCANNER.scan(
        pa.array([comment_block, mit_text[: len(mit_text) // 2]])
    ).to_pylist()
    assert (
        match["license"] == "MIT"
        and 0.85 < match["containment"] < 1
        and truncated_matches == []
    )


def test_retrieval_matches_brute_force_containment():
    def trigrams(text: str) -> set:
        words = text.split()
        return set(zip(words, words[1:], words[2:]))

    templates = {
        str(num_words): random_text(("template", num_words), num_words)
        for num_words in (3, 9, 30, 80, 200)
    }
    scanner = LicenseScanner(templates.items())
    texts = [
        f"{random_text(seed, seed)} {replace_words(template, seed, min(seed % 12, int(name)))} {random_text(-seed, 30)}"
        for name, template in templates.items()
        for seed in range(48)
    ]
    expected = [
        [
            name
            for name, template in templates.items()
            if len(trigrams(template) & trigrams(text))
            >= 0.85 * len(trigrams(template))
        ]
        for text in texts
    ]
    assert found(texts, scanner) == expected and 50 < expected.count([]) < 200


def test_ignores_fragments_scattered_within_or_across_texts():
    assert (
        found(
            [
                f"under the MIT {random_text(0, 9)} the MIT License",
                "all rights",
                "reserved",
                "CC BY 3.0",
            ]
        )
        == [[]] * 4
    )


def test_offsets_are_in_code_points_and_long_texts_are_not_truncated(spark):
    prefix = f"😀 é {random_text(0, 100_000)} "
    texts = [
        *EDGE_CASE_TEXTS,
        f"{prefix}All rights reserved. CC BY‑SA 4.0",
        "all rights reserved " * 3,
    ]
    *edge_case_matches, long_text_matches, repeated_matches = evaluate(
        spark, find_license_matches(SCANNER, "x"), texts
    )
    assert edge_case_matches == [[]] * len(EDGE_CASE_TEXTS)
    assert long_text_matches == [
        ("LicenseRef-All-Rights-Reserved", len(prefix), 19, 1),
        ("CC-BY-SA-4.0", len(prefix) + 21, 12, 1),
    ]
    assert [match.start for match in repeated_matches] == [0, 20, 40]


def test_handles_empty_table_and_conflicting_columns(spark):
    assert corpus(spark, []).select(find_license_matches(SCANNER)).collect() == []
    scanned_df = with_conflicting_columns(corpus(spark, ["CC BY 4.0"] * 2)).withColumn(
        "found", find_license_matches(SCANNER)
    )
    assert collect_sorted_rows(scanned_df.select(size("found"))) == [(1,), (1,)]
    assert_conflicting_columns_preserved(scanned_df)


def test_rejects_config_that_cannot_meet_recall_guarantee():
    assert [
        LicenseSearchConfig().rows_per_band(num_shingles) for num_shingles in (1, 8)
    ] == [1, 2]
    with pytest.raises(ValueError, match="too few"):
        LicenseScanner(search=LicenseSearchConfig(minima=32))
    with pytest.raises(ValueError, match="at least 3 words"):
        LicenseScanner([("MIT", "MIT License")])


def test_sample_corpus_matches_substring_search(spark, data_dir, sample_texts):
    notices = {
        "MIT": "under the MIT License",
        "Apache-2.0": "Apache License, Version 2.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
    }
    expected = set()
    for doc_id, text in sample_texts.items():
        expected |= {
            (doc_id, name) for name, notice in notices.items() if notice in (text or "")
        } or {(doc_id, None)}
    assert (
        set(
            collect_sorted_rows(document_licenses(spark, data_dir), "doc_id", "license")
        )
        == expected
    )
