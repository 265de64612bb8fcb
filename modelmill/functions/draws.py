"""Deterministic pseudorandom column expressions.

Each value is a hash of a seed and the row's key. Unlike ``F.rand``, it does not depend on row order or partitioning,
so a row gets the same value across task retries, cluster sizes and runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_int(
    low: int, high: int, seed: int, salt: str, keys: Sequence[str | Column]
) -> Column:
    """Sample an integer from ``low`` to ``high``, inclusive. Different salts give independent samples."""
    if high < low:
        raise ValueError(f"no integer lies between {low} and {high}")
    return (
        F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), *keys), F.lit(high - low + 1)) + low
    ).cast("int")


def choice(
    options: Sequence, seed: int, salt: str, keys: Sequence[str | Column]
) -> Column:
    """Sample one of ``options`` uniformly."""
    return F.get(
        F.array(*map(F.lit, options)),
        uniform_int(0, len(options) - 1, seed, salt, keys),
    )


def shuffle_key(seed: int, keys: Sequence[str]) -> Column:
    """Return the MD5 hex digest of ``<seed>:<key>``, a random sort key that other tools can reproduce."""
    return F.md5(
        F.concat_ws(":", F.lit(str(seed)), *(F.col(key).cast("string") for key in keys))
    )
