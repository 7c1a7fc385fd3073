from pathlib import Path

from tests.support import get_physical_plan, collect_sorted_rows
from weirhouse.jobs.analysis import products, queries, vocabulary
from weirhouse.jobs.analysis.cluster_check import cluster_check
from weirhouse.plans.literals import create_literal_table


def test_cluster_check_returns_expected_aggregates(spark):
    assert collect_sorted_rows(cluster_check(spark, 10_000_000)) == [
        (10_000_000, 500_000, 2_500_000_000_000)
    ]
    assert collect_sorted_rows(cluster_check(spark, 0)) == [(0, 0, 0)]


def test_count_tokens_counts_words_and_their_code_points(spark):
    counts_df = vocabulary.count_tokens(
        create_literal_table(
            spark, zip(["É\U0001f336  é\U0001f336", "é\n", "", None]), "t string"
        ),
        "t",
    )
    assert collect_sorted_rows(counts_df) == [
        ("char", "\n", 1),
        ("char", "é", 3),
        ("char", "\U0001f336", 2),
        ("word", "é\n", 1),
        ("word", "é\U0001f336", 2),
    ]


def test_groups_and_filters_words_by_initial(spark):
    words_df = create_literal_table(
        spark, zip(["bolt", "Blue", "blue", "Éte"]), "word string"
    )
    assert collect_sorted_rows(vocabulary.group_words_by_initial(words_df)) == [
        ("b", 3, ["BLUE", "BOLT"], "BLUE"),
        ("é", 1, ["ÉTE"], "ÉTE"),
    ]
    assert collect_sorted_rows(vocabulary.filter_words_by_initial(words_df, "b")) == [
        ("BLUE",),
        ("BLUE",),
        ("BOLT",),
    ]


def test_order_search_pushes_down_predicates_and_prunes_columns(spark, data_dir):
    plan = get_physical_plan(queries.order_search(spark, data_dir))
    assert (
        "In(payment_method, [Card,Wallet])" in plan
        and "GreaterThanOrEqual(total_amount,20.00)" in plan
    )
    assert "payment_status" not in plan


def test_writes_one_partition_per_product_name(spark, folder, many_tasks):
    written_df = products.write_partitioned_by_name(
        spark.range(1_100).selectExpr("id", "concat('name ', id) AS p_name"), folder
    )
    assert len(list(Path(folder).glob("p_name=name *"))) == 1_100
    assert collect_sorted_rows(written_df.filter("p_name = 'name 1099'")) == [
        (1_099, "name 1099")
    ]
