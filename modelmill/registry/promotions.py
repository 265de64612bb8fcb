"""Queries over the promotion log. A model's latest promotion sets its default version; the highest id breaks ties."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelmill.functions.dates import timestamp_ntz_lit
from modelmill.operators.ordered import preceding
from modelmill.operators.ranking import latest_per_key
from modelmill.session import checkpoint_dataframe


def default_versions(promotions: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return each model's latest promotion, optionally as of a given timestamp."""
    if as_of is not None:
        promotions = promotions.filter(F.col("promoted_at") <= timestamp_ntz_lit(as_of))
    return latest_per_key(promotions, ["model_name"], ["promoted_at", "promotion_id"])


def default_periods(
    promotions: DataFrame, max_rows_per_key: int | None = None
) -> DataFrame:
    """Return the contiguous validity periods (SCD Type 2) of each model's default; ``valid_to`` is exclusive."""
    keys = ["model_name"]
    deduplicated = checkpoint_dataframe(
        latest_per_key(promotions, [*keys, "promoted_at"], ["promotion_id"])
    )
    with_previous = preceding(
        deduplicated,
        keys,
        ["promoted_at"],
        {"replaced": "version_name"},
        max_rows_per_key,
    )
    changes = checkpoint_dataframe(
        with_previous.filter(~F.col("version_name").eqNullSafe(F.col("replaced")))
    )
    periods = preceding(
        changes,
        keys,
        [F.desc("promoted_at")],
        {"valid_to": "promoted_at"},
        max_rows_per_key,
    )
    history = preceding(
        periods,
        [*keys, "version_name"],
        ["promoted_at"],
        {"before": "promoted_at"},
        max_rows_per_key,
    )
    return history.select(
        *keys,
        "version_name",
        "promotion_id",
        F.col("promoted_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        F.col("before").isNotNull().alias("is_rollback"),
    )
