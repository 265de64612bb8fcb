"""Daily pipeline that refreshes features, predictions and metrics for a deployed model."""

from __future__ import annotations

from modelmill.plans import feature, inference, monitoring
from modelmill.plans.project import StageResult, Project
from modelmill.plans.publishing import expire_replaced

STEPS = {
    "feature": feature.run,
    "inference": inference.run,
    "monitoring": monitoring.run,
    "expiry": expire_replaced,
}


def run(project: Project) -> dict[str, StageResult]:
    """Refresh all outputs as of the run time, then expire data they no longer need."""
    return {name: step(project) for name, step in STEPS.items()}
