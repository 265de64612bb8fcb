"""Customer purchase recency and frequency features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelmill.functions.dates import calendar_days_between
from modelmill.functions.numbers import round_half_away

# Length of the window over which purchase_frequency counts orders.
FREQUENCY_PERIOD_DAYS = 30


def purchase_pattern_features() -> dict[str, Column]:
    """Return the derived columns of the customer feature view.

    Elapsed days are relative to the snapshot time, not the current date, so recomputing a row gives the same result.
    """
    snapshot_time = F.col("behavior_updated_at")
    recency_days = calendar_days_between(F.col("last_purchase_date"), snapshot_time)
    expected_interval_days = F.try_divide(
        F.lit(FREQUENCY_PERIOD_DAYS), "purchase_frequency"
    )
    return {
        "annual_income": round_half_away(F.col("annual_income")),
        "average_order_per_month": F.try_divide("total_orders", "tenure_months"),
        "days_since_last_purchase": recency_days,
        "days_since_signup": calendar_days_between(F.col("signup_date"), snapshot_time),
        "expected_days_between_purchases": expected_interval_days,
        "days_since_expected_last_purchase_date": round_half_away(
            recency_days - expected_interval_days
        ),
    }
