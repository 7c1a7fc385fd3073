import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    corpus,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from weirhouse.llm import sharding
from weirhouse.llm.queries import document_shards
from weirhouse.llm.sharding import (
    assign_shards,
    plan_shards,
    text_shard_key,
    text_size_bytes,
    write_shards,
)
from weirhouse.plans.literals import create_literal_table


def least_capacity(sizes: list[int], num_shards: int) -> int:
    """Return the minimum size of the largest shard, using dynamic programming over all split points."""
    prefix_sums = list(accumulate(sizes, initial=0))
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = [
            min(
                max(best[split], total - prefix_sums[split]) for split in range(end + 1)
            )
            for end, total in enumerate(prefix_sums)
        ]
    return best[-1]


def assert_contiguous_slots(shard_slot_pairs: list[tuple[int, int]]) -> None:
    counts = Counter(shard for shard, _ in shard_slot_pairs)
    assert sorted(shard_slot_pairs) == [
        (shard, slot) for shard in range(len(counts)) for slot in range(counts[shard])
    ]


@pytest.mark.parametrize(
    ("seed", "shards", "hot_copies"),
    [(0, 1, 0), (1, 3, 0), (2, 8, 0), (3, 8, 100), (4, 20, 10)],
)
def test_range_partitioning_minimizes_largest_shard(
    spark, monkeypatch, seed, shards, hot_copies
):
    monkeypatch.setattr(sharding, "_PASS_BITS", 0)
    rng = random.Random(seed)
    keys = [
        rng.getrandbits(rng.choice([6, 20, 63])) * rng.choice([-1, 1])
        for _ in range(200)
    ]
    rows = [(key, rng.randint(0, 999)) for key in keys]
    rows += [(5, 500)] * hot_copies
    df = create_literal_table(spark, rows, "key bigint, size bigint")
    result = collect_sorted_rows(
        assign_shards(df, shards, key=col("key"), size=col("size")),
        "shard",
        "slot",
        "key",
        "size",
    )

    size_by_key, size_by_shard = Counter(), Counter()
    for shard, _, key, size in result:
        size_by_key[key] += size
        size_by_shard[shard] += size
    assert sorted(row[2:] for row in result) == sorted(rows)
    assert [key for _, _, key, _ in result] == sorted(key for key, _ in rows)
    assert len({(shard, key) for shard, _, key, _ in result}) == len(size_by_key)
    assert max(size_by_shard.values()) == least_capacity(
        [size_by_key[key] for key in sorted(size_by_key)], shards
    )
    assert len(size_by_shard) == shards
    assert_contiguous_slots([row[:2] for row in result])


def test_colocates_duplicate_edge_case_texts_and_preserves_columns(spark, many_tasks):
    rows = [*enumerate(EDGE_CASE_TEXTS), *enumerate(EDGE_CASE_TEXTS), (None, "one")]
    df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "shard", lit("old")
    )
    sharded_df = assign_shards(
        df, 30, key=text_shard_key(), size=text_size_bytes(), order=["doc_id"]
    )
    assert len(set(collect_sorted_rows(sharded_df, "text", "shard"))) == len(
        EDGE_CASE_TEXTS
    )
    assert collect_sorted_rows(sharded_df, "doc_id", "text") == collect_sorted_rows(
        df, "doc_id", "text"
    )
    assert_contiguous_slots(collect_sorted_rows(sharded_df, "shard", "slot"))
    assert_conflicting_columns_preserved(sharded_df)


def test_null_keys_sort_first_and_null_sizes_count_as_zero(spark):
    df = create_literal_table(
        spark,
        [(None, 4), (None, None), (1, -9), (1, 2), (2, 2)],
        "key bigint, size bigint",
    )
    sharded_df = assign_shards(df, 2, key=col("key"), size=col("size"))
    assert collect_sorted_rows(sharded_df, "key", "shard") == [
        (None, 0),
        (None, 0),
        (1, 1),
        (1, 1),
        (2, 1),
    ]


def test_handles_empty_table_and_rejects_zero_shards(spark):
    assert (
        assign_shards(
            corpus(spark, []), 8, key=text_shard_key(), size=text_size_bytes()
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="at least one shard"):
        plan_shards(spark.range(1).select("id", "id"), 0)


def test_writes_one_partition_directory_per_shard(spark, folder):
    plan = write_shards(spark.range(90), f"{folder}/out", 3, key=col("id"), size=lit(2))
    assert (plan.capacity, plan.last_keys, plan.rows_before) == (
        60,
        [29, 59, 89],
        [0, 30, 60],
    )
    assert collect_sorted_rows(spark.read.parquet(f"{folder}/out/shard=1")) == [
        (row_id,) for row_id in range(30, 60)
    ]


def test_sample_corpus_shards_are_balanced_and_colocate_duplicates(
    spark, data_dir, sample_texts
):
    result = document_shards(spark, data_dir)
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int>"
    )
    encoded_texts = {
        doc_id: (text or "").encode() for doc_id, text in sample_texts.items()
    }
    assert collect_sorted_rows(
        result, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == [
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded_texts.items()
    ]
    shards_by_text = defaultdict(set)
    size_by_text = Counter()
    size_by_shard = Counter()
    for doc_id, size, shard in collect_sorted_rows(result, "doc_id", "size", "shard"):
        shards_by_text[sample_texts[doc_id]].add(shard)
        size_by_text[sample_texts[doc_id]] += size
        size_by_shard[shard] += size
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert len(size_by_shard) == 8
    assert all(
        abs(shard_size - size_by_shard.total() / 8) <= max(size_by_text.values())
        for shard_size in size_by_shard.values()
    )
    assert_contiguous_slots(collect_sorted_rows(result, "shard", "slot"))
