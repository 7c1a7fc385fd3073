import pytest

import corpus_pipeline
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    random_text,
    replace_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from weirhouse.plans.literals import create_literal_table
from weirhouse.plans.workspace import materialise
from weirhouse.sources.tables import read_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LEAKED_TEXT = random_text("leak", 40)

# Synthetic documents: clean text (given a boilerplate footer below), spam, duplicates, a benchmark leak and edge cases.
CLEAN_DOCS = {doc_id: random_text(doc_id, 40 + 3 * doc_id) for doc_id in range(40)}
SPAM_DOCS = {doc_id: "buy " * doc_id for doc_id in range(100, 130)}
DUPLICATE_AND_CONTAMINATED_DOCS = [
    (200, CLEAN_DOCS[30]),
    (201, replace_words(CLEAN_DOCS[31], 0, 1)),
    (202, f"{random_text(202, 60)} {LEAKED_TEXT}"),
]
EDGE_CASE_DOCS = [
    (300, None),
    (301, ""),
    (302, random_text(302, 20_000)),
    (None, random_text("no id", 50)),
    *[(303, random_text(303, 50))] * 2,
]


def write_tables(
    spark,
    data_dir: str,
    texts: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> None:
    rows = [
        (doc_id, text, None, "site" if doc_id in CLEAN_DOCS else None, None)
        for doc_id, text in texts
    ]
    with_conflicting_columns(
        create_literal_table(spark, rows, DOCUMENT_SCHEMA)
    ).write.parquet(f"{data_dir}/documents.parquet")
    create_literal_table(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_literal_table(
        spark, benchmark_items, "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict:
    """Run the pipeline and return the input documents and each stage's output, keyed by name."""
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = [
        *((doc_id, f"{text}\nfooter") for doc_id, text in CLEAN_DOCS.items()),
        *SPAM_DOCS.items(),
        *DUPLICATE_AND_CONTAMINATED_DOCS,
        *EDGE_CASE_DOCS,
    ]
    labels = [
        *((doc_id, 1) for doc_id in [*range(30), 300, 301, 302]),
        *((doc_id, 0) for doc_id in range(100, 120)),
    ]
    write_tables(spark, data_dir, texts, labels, [(0, LEAKED_TEXT)])
    results = {"documents": (docs_df := read_table(spark, data_dir, "documents"))}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = materialise(stage(spark, docs_df, data_dir))
    return results


def ids(df) -> list:
    return [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")]


def test_each_stage_removes_only_expected_documents(stages):
    assert (
        ids(stages["quality"])
        == ids(stages["line_dedup"])
        == [None, *CLEAN_DOCS, 200, 201, 202, 300, 301, 302, 303, 303]
    )
    assert ids(stages["near_dedup"]) == [None, *CLEAN_DOCS, 202, 300, 301, 302, 303]
    assert ids(stages["decontamination"]) == [None, *CLEAN_DOCS, 300, 301, 302, 303]
    assert ids(stages["packing"].filter("piece = 0")) == ids(stages["decontamination"])


def test_boilerplate_is_removed_before_downstream_stages(stages):
    retained_rows = collect_sorted_rows(
        stages["decontamination"].filter("doc_id < 40 OR doc_id = 300"),
        "doc_id",
        "text",
        "n_chars",
    )
    assert retained_rows == [
        *((doc_id, text, len(text)) for doc_id, text in CLEAN_DOCS.items()),
        (300, None, None),
    ]


def test_all_stages_except_last_preserve_schema(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert stages[name].dtypes == stages["documents"].dtypes
        assert_conflicting_columns_preserved(stages[name])


def test_pipeline_handles_empty_tables(spark, folder):
    write_tables(spark, folder, [], [], [])
    packed_df = corpus_pipeline.run(spark, folder)
    assert packed_df.collect() == [] and {"doc_id", "sequence_id", "offset"} <= set(
        packed_df.columns
    )
