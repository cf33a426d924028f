"""The model interface used by the scoring jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from groundstop.config import DEFAULTS, ScoreScale
from groundstop.operators.scenarios import with_score


class Model(ABC):
    """Predicts the disruption index from named features and `airport_code`, without a shuffle."""

    @abstractmethod
    def predict(self, df: DataFrame) -> DataFrame:
        """Add the `raw_prediction` column."""

    def score(self, df: DataFrame, scale: ScoreScale = DEFAULTS.scale) -> DataFrame:
        """Add the `raw_prediction`, `score` and `band` columns."""
        return with_score(self.predict(df), scale)
