"""Random sampling and sample-based estimates."""

import math
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, greatest, sqrt

from weirhouse.functions import draws
from weirhouse.operators.ordering import slice_rows


def sample_rows(df: DataFrame, key: str, size: int, *, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or return all rows if there are fewer.

    Each row gets a pseudorandom value derived from its unique ``key`` and the rows with the lowest values are
    selected, so the sample does not depend on input order or partitioning. Only candidates below a threshold are
    sorted, and never in a single task.
    """
    row_count = df.count()
    if row_count <= size:
        return df
    scored_df = df.withColumn("_lot", draws.uniform(key, seed))
    threshold = (size + 5 * math.sqrt(size) + 1) / row_count
    while True:
        candidates_df = scored_df.filter(col("_lot") < threshold)
        sample_df = slice_rows(
            candidates_df, "_position", ["_lot", key], stop=size
        ).drop("_lot", "_position")
        if sample_df.count() == size:
            return sample_df
        threshold *= 2


def estimate_row_count(
    df: DataFrame, *, fraction: float, seed: int, confidence: float = 0.95
) -> DataFrame:
    """Estimate the total row count from a sample.

    Returns one row with ``sampled_rows``, the ``estimate``, and a score confidence interval from ``low`` to ``high``.
    """
    if not (0 < fraction <= 1 and 0 < confidence < 1):
        raise ValueError("The fraction and the confidence must lie between 0 and 1.")
    variance_factor = (
        NormalDist().inv_cdf((1 + confidence) / 2) ** 2 * (1 - fraction) / fraction
    )
    estimate = F.round(col("sampled_rows") / fraction).cast("bigint")
    centre = estimate + variance_factor / 2
    margin = sqrt(variance_factor * (estimate + variance_factor / 4))
    return (
        df.sample(fraction=fraction, seed=seed)
        .agg(count("*").alias("sampled_rows"))
        .select(
            "sampled_rows",
            estimate.alias("estimate"),
            greatest(floor(centre - margin), "sampled_rows").alias("low"),
            ceil(centre + margin).alias("high"),
        )
    )
