"""Min-max and fixed 0-100 scaling of the disruption index, and severity band assignment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from groundstop.config import DEFAULTS, ScoreScale

BANDS = ("smooth", "moderate", "severe")


def minmax_score(raw: Column, low: float | None, high: float | None) -> Column:
    """Scale `low` to 0 and `high` to 100 without clipping. If the range is zero, divide by 1."""
    if low is None or high is None:
        return F.lit(None).cast("double")
    return (raw - low) / ((high - low) or 1.0) * 100.0


def clipped_score(raw: Column, scale: ScoreScale = DEFAULTS.scale) -> Column:
    """Compute the score on the fixed scale, clipped to [0, 100]. Nulls are preserved."""
    return (
        F.when(raw < scale.low, 0.0)
        .when(raw > scale.high, 100.0)
        .otherwise(minmax_score(raw, scale.low, scale.high))
    )


def severity_band(score: Column, scale: ScoreScale = DEFAULTS.scale) -> Column:
    """Map a score to its severity band. Nulls are preserved."""
    smooth, moderate, severe = BANDS
    return (
        F.when(score < scale.moderate_from, smooth)
        .when(score < scale.severe_from, moderate)
        .when(score.isNotNull(), severe)
    )
