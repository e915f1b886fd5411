"""Deterministic, hash-based pseudorandom values.

``rand`` depends on how rows are partitioned, so a retried task may produce different values. These
functions hash a row's key, so results are reproducible across runs and clusters. Values generated
with a different ``salt`` are independent of each other.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName

_DOUBLE_STEPS = 2**53


def seeded_random_int(
    upper_bound: int | Column, key: ColumnOrName, seed: int, salt: str
) -> Column:
    """Return a pseudorandom integer in ``[0, upper_bound)``."""
    return F.pmod(
        F.xxhash64(F.lit(salt), F.lit(seed).cast("bigint"), key), F.lit(upper_bound)
    )


def uniform(key: ColumnOrName, seed: int, salt: str) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return seeded_random_int(_DOUBLE_STEPS, key, seed, salt) / _DOUBLE_STEPS
