"""Table partitioning schemes that let incremental updates read only the affected partitions.

Each scheme is a SQL expression that evaluates to an integer.
"""

from __future__ import annotations

from collections.abc import Sequence


def partition_by_days(time_column: str, days: int = 1) -> str:
    return f"floor(unix_date(cast({quoted(time_column)} as date)) / {days})"


def partition_by_month(time_column: str) -> str:
    return f"year({quoted(time_column)}) * 100 + month({quoted(time_column)})"


def bucket_by_key(keys: Sequence[str], num_buckets: int) -> str:
    """Build a hash bucket expression. Keys are cast to string so that narrower key types map to the same bucket."""
    return f"pmod(xxhash64({', '.join(f'string({quoted(key)})' for key in keys)}), {num_buckets})"


def quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
