"""Job settings and their defaults."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from typing import Any, Literal, get_args

FillScope = Literal["global", "airport"]
CodeRule = Literal["strip_k", "drop_first"]
SplitRule = Literal["position", "time"]

# Maximum valid precipitation depth. Excludes the missing-value sentinel, which decodes to 999.9 mm.
TRUE_PRECIP_CAP_MM = 999.0


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for the gradient-boosted regression trees.

    Leaf values are not regularized, so `min_leaf_rows` is needed to prevent individual outlier
    hours from getting their own leaves.
    """

    rounds: int = 500
    learning_rate: float = 0.05
    max_depth: int = 6
    seed: int = 42
    min_leaf_rows: int = 30


@dataclass(frozen=True)
class ScoreScale:
    """Index bounds that map to scores 0 and 100, and score thresholds for the severity bands."""

    low: float = -2.0
    high: float = 8.0
    moderate_from: float = 30.0
    severe_from: float = 70.0


@dataclass(frozen=True)
class Settings:
    """Run configuration, excluding the input and output directories.

    Attributes:
        carrier: Carrier whose flights are used to compute the disruption index.
        airports: ICAO codes to include; None uses every airport in the `target_airports` table.
        years: Years to fetch weather data for.
        source_url: Base HTTP URL or directory containing the `<year>/<station>.csv` files;
            None uses the responses recorded in the `remote_responses` table.
        download_connections: Maximum number of concurrent requests to `source_url`.
        from_files: Whether to read reports and flights from raw CSV files and ZIP archives
            instead of the `observations` and `flights` tables.
        precip_cap_mm: Depths above this cap are treated as no precipitation. The default
            accepts the missing-value sentinel as 999.9 mm; 999 excludes it.
        fill_scope: "global" forward-fills an airport's leading nulls from the previous airport
            in code order; "airport" fills only within each airport.
        code_rule: How to map weather ICAO codes to the three-letter codes in the flight data.
            "strip_k" drops all leading K's; "drop_first" also matches KKxx and Pxxx airports.
        align_clocks: Whether training accounts for time zones when joining local flight hours
            to UTC weather hours, instead of joining on equal wall-clock values.
        interactions: Whether to include the three interaction features as model inputs.
        split_by: "position" holds out the last airports; "time" holds out the latest hours.
        train_fraction: Fraction of rows used for training.
        index_base_end: Exclusive end date of the baseline period for a frozen index.
        boosting: Hyperparameters for the production model.
        study_rounds: Number of trees in studies that compare or inspect several models.
        scale: Fixed 0-100 scale for what-if scores.
        trained_model: Directory of a saved model to use for scoring instead of the input
            directory's `model_features` and `model_nodes` tables.
        scale_from_model: Whether scores 0 and 100 correspond to the minimum and maximum training
            labels of `trained_model` instead of the bounds of `scale`.
        max_model_nodes: Maximum number of tree nodes to load and send to every task.
    """

    carrier: str = "WN"
    airports: tuple[str, ...] | None = None
    years: tuple[int, ...] = (2022, 2023, 2024)
    source_url: str | None = None
    download_connections: int = 8
    from_files: bool = False
    precip_cap_mm: float = 1000.0
    fill_scope: FillScope = "global"
    code_rule: CodeRule = "strip_k"
    align_clocks: bool = False
    interactions: bool = False
    split_by: SplitRule = "position"
    train_fraction: float = 0.8
    index_base_end: date = date(2024, 1, 1)
    boosting: Boosting = Boosting()
    study_rounds: int = 30
    scale: ScoreScale = ScoreScale()
    trained_model: str | None = None
    scale_from_model: bool = False
    max_model_nodes: int = 2_000_000

    def __post_init__(self) -> None:
        choices = {
            "fill_scope": FillScope,
            "code_rule": CodeRule,
            "split_by": SplitRule,
        }
        for name, allowed in choices.items():
            if getattr(self, name) not in get_args(allowed):
                raise ValueError(f"{name} must be one of {get_args(allowed)}.")
        if self.scale_from_model and not self.trained_model:
            raise ValueError("scale_from_model needs a trained_model.")

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from parsed TOML, where `boosting` and `scale` are nested tables."""
        converters = {
            "airports": tuple,
            "years": tuple,
            "boosting": lambda table: Boosting(**table),
            "scale": lambda table: ScoreScale(**table),
        }
        converted = {
            name: converters[name](values[name])
            for name in converters.keys() & values.keys()
        }
        return cls(**{**values, **converted})

    def corrected(self) -> Settings:
        """Return a copy of these settings that corrects all known biases in the standard method."""
        return replace(
            self,
            precip_cap_mm=TRUE_PRECIP_CAP_MM,
            fill_scope="airport",
            code_rule="drop_first",
            align_clocks=True,
            interactions=True,
            split_by="time",
        )

    @property
    def study_boosting(self) -> Boosting:
        return replace(self.boosting, rounds=self.study_rounds)


DEFAULTS = Settings()
