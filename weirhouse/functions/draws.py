"""Deterministic, seeded random values derived from a row's key.

``rand`` and ``randn`` depend on partitioning and row order, so a retried task may produce different values. These
functions hash the key instead. Values generated with different seeds are independent.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    date_from_unix_date,
    floor,
    lit,
    log1p,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from weirhouse.functions.columns import ColumnOrName

_DOUBLE_PRECISION_BITS = 53
_SECONDS_PER_DAY = 86_400


def uniform(key: ColumnOrName, seed: int | str) -> Column:
    """Return a uniformly distributed value in ``[0, 1)``."""
    bits = shiftrightunsigned(
        xxhash64(lit(str(seed)), key), 64 - _DOUBLE_PRECISION_BITS
    )
    return bits / float(2**_DOUBLE_PRECISION_BITS)


def normal(key: ColumnOrName, seed: int | str) -> Column:
    """Return a standard normal value using the Box-Muller transform."""
    radius = sqrt(-2 * log1p(-uniform(key, f"{seed} radius")))
    return radius * cos(2 * math.pi * uniform(key, f"{seed} angle"))


def random_int(key: ColumnOrName, seed: int | str, low: int, high: int) -> Column:
    """Return a uniformly distributed integer between ``low`` and ``high``, inclusive."""
    return low + floor(uniform(key, seed) * (high - low + 1))


def random_utc_date(
    key: ColumnOrName, seed: int | str, min_epoch_seconds: int, max_epoch_seconds: int
) -> Column:
    """Return the UTC date of a random Unix timestamp between the given bounds, inclusive."""
    epoch_seconds = random_int(key, seed, min_epoch_seconds, max_epoch_seconds)
    return date_from_unix_date(floor(epoch_seconds / _SECONDS_PER_DAY).cast("int"))
