"""Pipeline settings, loaded from a TOML file with one section per stage. All keys are optional."""

from __future__ import annotations

import datetime as dt
import math
import tomllib
from collections.abc import Sequence
from dataclasses import dataclass, fields, replace


@dataclass(frozen=True)
class CleanSettings:
    """File names or globs of CSV exports in the input directory. Sources left unset are read from Parquet."""

    events_csv: str | None = None
    properties_csv: str | None = None
    categories_csv: str | None = None


@dataclass(frozen=True)
class FeatureSettings:
    rolling_windows: Sequence[int] = (3, 7, 14, 30, 60)
    sales_lags: Sequence[int] = (1, 7, 14)
    sales_smoothing: float = 5.0
    max_sequence_length: int = 50


@dataclass(frozen=True)
class DemandSettings:
    validation_days: int = 7
    drop_zero_target: bool = True
    use_sample_weight: bool = True
    ridge: float = 0.01
    max_iterations: int = 25
    trials: int = 25
    search_minutes: float = math.inf
    parallel_trials: int = 8
    seed: int = 42


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting and early stopping parameters. Hyperparameter search overrides all but the last four."""

    variance_power: float = 1.0
    learning_rate: float = 0.05
    max_leaves: int = 16
    min_leaf_rows: int = 20
    feature_fraction: float = 0.8
    row_fraction: float = 0.8
    l1: float = 0.0
    l2: float = 5.0
    max_trees: int = 1500
    patience: int = 3
    min_gain: float = 0.01
    whole_items: bool = True


@dataclass(frozen=True)
class NextItemSettings:
    rule_steps: int = 3
    step_decay: float = 0.5
    history_decay: float = 0.7
    repeat_bonus: float = 0.3
    shrinkage: float = 5.0
    train_share: float = 0.8
    parallel_trials: int = 5
    seed: int = 42


@dataclass(frozen=True)
class RecurrentSettings:
    embedding_size: int = 32
    hidden_size: int = 64
    layers: int = 1
    dropout: float = 0.0
    epochs: int = 5
    batch_size: int = 16
    learning_rate: float = 0.02
    weight_decay: float = 1e-5
    negatives: int = 256
    copies: int = 0
    steps_per_average: int = 128
    train_share: float = 0.8
    parallel_trials: int = 5
    refit_epochs: int = 15
    seed: int = 42


@dataclass(frozen=True)
class ServingSettings:
    """Directory names under ``models`` of the saved models that the daily refresh uses for scoring."""

    demand_model: str = "demand_baseline"
    next_item_model: str = "next_item"


@dataclass(frozen=True)
class DashboardSettings:
    """Dashboard filters. The defaults include all dates and categories."""

    start: dt.date | None = None
    end: dt.date | None = None
    categories: Sequence[int] = ()


@dataclass(frozen=True)
class Settings:
    clean: CleanSettings = CleanSettings()
    features: FeatureSettings = FeatureSettings()
    demand: DemandSettings = DemandSettings()
    boosting: BoostingSettings = BoostingSettings()
    next_item: NextItemSettings = NextItemSettings()
    recurrent: RecurrentSettings = RecurrentSettings()
    serving: ServingSettings = ServingSettings()
    dashboard: DashboardSettings = DashboardSettings()


def load_settings(config_file: str | None) -> Settings:
    """Return the defaults overridden by ``config_file``. Raises ``ValueError`` on an unknown section or key."""
    settings = Settings()
    if config_file is None:
        return settings
    with open(config_file, "rb") as file:
        sections = tomllib.load(file)
    for name, overrides in sections.items():
        if name not in {field.name for field in fields(Settings)}:
            raise ValueError(f"{config_file}: unknown section [{name}]")
        defaults = getattr(settings, name)
        unknown_keys = sorted(
            set(overrides) - {field.name for field in fields(defaults)}
        )
        if unknown_keys:
            raise ValueError(
                f"{config_file}: unknown keys in [{name}]: {', '.join(unknown_keys)}"
            )
        settings = replace(settings, **{name: replace(defaults, **overrides)})
    return settings
