"""Business rules for subscription churn and pricing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelmill.functions.rules import decode, first_match, point_score

# Churn scoring: points per risk factor, the maximum random noise, and the threshold the total must exceed.
CHURN_POINTS = {
    "satisfaction_score <= 3": 40,
    "support_tickets >= 5": 25,
    "avg_monthly_sessions < 5": 20,
    "contract_type = 'month-to-month'": 30,
    "tenure_months < 6": 15,
    "plan_type = 'basic'": 10,
}
MAX_NOISE = 30
CHURN_THRESHOLD = 70

# Minimum and maximum monthly charge per plan. Unknown plans use premium pricing.
PLAN_PRICES = {
    "basic": (19.99, 29.99),
    "standard": (39.99, 59.99),
    "premium": (69.99, 99.99),
}


def churn_rule(noise: Column) -> dict[str, Column]:
    """Return the churn score, the label after adding ``noise``, and the churn probability over all noise values."""
    score = point_score(
        (F.expr(condition), points) for condition, points in CHURN_POINTS.items()
    )
    num_churn_outcomes = F.least(
        F.greatest(score + MAX_NOISE - CHURN_THRESHOLD, F.lit(0)), F.lit(MAX_NOISE + 1)
    )
    return {
        "rule_score": score,
        "noise": noise,
        "rule_label": (score + noise > CHURN_THRESHOLD).cast("int"),
        "label_chance": num_churn_outcomes / (MAX_NOISE + 1),
    }


def price_band(plan: Column, charge: Column) -> dict[str, Column]:
    """Return the plan's price range, the surcharge over its minimum, and the band the charge falls in."""
    min_charge, max_charge = (
        decode(
            plan,
            {name: prices[index] for name, prices in PLAN_PRICES.items()},
            PLAN_PRICES["premium"][index],
        )
        for index in (0, 1)
    )
    bands = [
        (charge.isNull(), "unknown"),
        (charge < min_charge, "below"),
        (charge == min_charge, "base"),
        (charge <= max_charge, "within"),
    ]
    return {
        "lowest_charge": min_charge,
        "highest_charge": max_charge,
        "surcharge": charge - min_charge,
        "band": first_match(bands, "above"),
    }
