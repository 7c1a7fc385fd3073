from tests.support import evaluate, collect_sorted_rows
from weirhouse.functions import draws
from weirhouse.functions.user_defined import (
    flat_map_rows,
    make_pandas_udf,
    make_scalar_udf,
)

LARGE_BIGINT = 2**62 + 1


def test_scalar_udf_skips_nulls(spark):
    bracket_udf = make_scalar_udf(lambda n: f"<{n}>", "string")
    assert evaluate(spark, bracket_udf("x"), [LARGE_BIGINT, None], "bigint") == [
        f"<{LARGE_BIGINT}>",
        None,
    ]


def test_pandas_udf_preserves_nulls_and_bigint_precision(spark):
    assert evaluate(
        spark, make_pandas_udf(lambda s: s * 2, "double")("x"), [1.5, None], "double"
    ) == [3.0, None]
    df = spark.sql(f"SELECT explode(array({LARGE_BIGINT}L, NULL)) AS x")
    assert collect_sorted_rows(
        df.select(make_pandas_udf(lambda s: s + 2, "bigint")("x"))
    ) == [(None,), (LARGE_BIGINT + 2,)]


def test_flat_map_rows_filters_maps_and_expands(spark):
    result_df = flat_map_rows(
        spark.range(3),
        lambda row: ({"n": row["id"]} for _ in range(row["id"] * 7_000)),
        "n int",
    )
    assert collect_sorted_rows(result_df.groupBy("n").count()) == [
        (1, 7_000),
        (2, 14_000),
    ]


def test_random_draws_depend_on_key_and_seed_but_not_partitioning(spark):
    def collect_draws(num_partitions: int, seed: int) -> list[tuple]:
        return collect_sorted_rows(
            spark.range(0, 50, 1, num_partitions).select("id", draws.normal("id", seed))
        )

    assert (
        collect_draws(1, seed=5) == collect_draws(7, seed=5) != collect_draws(1, seed=6)
    )
