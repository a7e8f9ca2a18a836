"""Planning assumptions and model settings, used by operators as overridable defaults."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from fractions import Fraction

from gridloom.schema import (
    ENERGY_SOURCES,
    HUMIDITY,
    IRRADIANCE,
    PRECIPITATION,
    TEMPERATURE,
    WIND_SPEED,
)

# Forecasting: the forecast horizon and the history required to fit a model.
HORIZON = 7
LOOKBACK = 30
DEMAND_LAGS = (1, 2, 3, 7, 14, 30)
MIN_TRAIN_ROWS = 365
HEAT_THRESHOLD_C = 33.0

# Long-range forecast: its length and the clipping bounds for demand and sampled weather.
FORECAST_DAYS = 1096
DEMAND_LIMITS_MW = (5000.0, 15000.0)
WEATHER_LIMITS = {
    TEMPERATURE: (18.0, 40.0),
    HUMIDITY: (30.0, 98.0),
    PRECIPITATION: (0.0, float("inf")),
    WIND_SPEED: (0.5, 10.0),
    IRRADIANCE: (0.4, 8.0),
}

# Dispatch uses a trailing window ending on the latest date and assumes peak demand lasts all day.
DISPATCH_DAYS = 90
HOURS_AT_PEAK = 24.0

# Percentage points of generation shifted from coal to solar and wind in the carbon reports.
SCENARIO_SHIFTS_PP = (10, 20)


@dataclass(frozen=True)
class Source:
    """A generation source. If ``max_mw`` is None, output is capped by daily weather potential."""

    name: str
    cost_per_mwh: float
    g_per_kwh: float
    min_mw: float
    max_mw: float | None


# Cost, life-cycle CO2 factor and output range of the six sources.
SOURCE_CATALOG = (
    Source("coal", 3500.0, 950.0, 2000.0, 9000.0),
    Source("gas", 5200.0, 450.0, 200.0, 2000.0),
    Source("hydro", 1200.0, 24.0, 300.0, 1500.0),
    Source("nuclear", 2800.0, 12.0, 1000.0, 1050.0),
    Source("solar", 2200.0, 41.0, 0.0, None),
    Source("wind", 2400.0, 11.0, 0.0, None),
)
EMISSION_FACTORS = {source.name: source.g_per_kwh for source in SOURCE_CATALOG}

# Fixed dispatch order for the baseline policies, and the slack source that covers the remainder.
PRIORITY_ORDER = ("hydro", "nuclear", "solar", "wind", "coal", "gas")
SLACK_SOURCE = "coal"


@dataclass(frozen=True)
class Objective:
    """The dispatch objective: minimise a weighted sum of cost and priced emissions."""

    cost_weight_pct: int = 60
    cost_per_g_kwh: float = 8.0

    def score(self, cost_per_mwh, g_per_kwh):
        """Score scalars or columns for the merit order, lowest first. Integer weights keep ties exact."""
        cost_weight, total_weight = Fraction(
            self.cost_weight_pct, 100
        ).as_integer_ratio()
        emission_weight = (total_weight - cost_weight) * self.cost_per_g_kwh
        return cost_weight * cost_per_mwh + emission_weight * g_per_kwh


@dataclass(frozen=True)
class Site:
    """Installed renewable capacity for a series. Field names match the registry columns."""

    solar_installed_mw: float = 6000.0
    wind_installed_mw: float = 10000.0
    hub_height_m: float = 80.0
    shear_alpha: float = 0.14


@dataclass(frozen=True)
class TrainingConfig:
    """Forecast horizon, in rows, and the chronological train/validation/test split per series.

    The oldest ``train_fraction`` of days is the training set, the next ``val_fraction`` is the
    validation set and the rest is the test set.
    """

    horizon: int = HORIZON
    train_fraction: float = 0.70
    val_fraction: float = 0.15

    def __post_init__(self):
        if not isinstance(self.horizon, int) or self.horizon < 1:
            raise ValueError("the horizon must be a whole number of rows, at least 1")
        if not 0 < self.train_fraction <= self.val_end < 1:
            raise ValueError(
                "the train and val fractions must leave days to train and to test on"
            )

    @property
    def val_end(self) -> float:
        """The fraction of a series' days that precedes the test period."""
        return self.train_fraction + self.val_fraction


@dataclass(frozen=True)
class Settings:
    """User-configurable job settings: planning assumptions and training configuration."""

    site: Site = Site()
    catalog: tuple[Source, ...] = SOURCE_CATALOG
    objective: Objective = Objective()
    training: TrainingConfig = TrainingConfig()

    def __post_init__(self):
        if tuple(source.name for source in self.catalog) != ENERGY_SOURCES:
            raise ValueError(
                f"the catalog must list {', '.join(ENERGY_SOURCES)}, in this order"
            )
        for source in self.catalog:
            if source.max_mw is not None and source.max_mw < source.min_mw:
                raise ValueError(f"the maximum of {source.name} is below its minimum")

    @property
    def emission_factors(self) -> dict[str, float]:
        """Grams of CO2 per kWh by source."""
        return {source.name: source.g_per_kwh for source in self.catalog}

    @property
    def planning(self) -> dict[str, dict]:
        """Site, sources and objective as plain dicts, in the format accepted by ``changed``."""
        sources = {source.name: asdict(source) for source in self.catalog}
        return {
            "site": asdict(self.site),
            "sources": sources,
            "objective": asdict(self.objective),
        }

    def changed(
        self,
        site: Mapping[str, float] | None = None,
        sources: Mapping[str, Mapping[str, float]] | None = None,
        objective: Mapping[str, float] | None = None,
        training: Mapping[str, float] | None = None,
    ) -> "Settings":
        """Return a copy with the given overrides, e.g. ``sources={"coal": {"max_mw": 0}}``."""
        sources = sources or {}
        if unknown := sources.keys() - ENERGY_SOURCES:
            raise ValueError(f"there is no source named {', '.join(sorted(unknown))}")
        return Settings(
            replace(self.site, **site or {}),
            tuple(
                replace(source, **sources.get(source.name, {}))
                for source in self.catalog
            ),
            replace(self.objective, **objective or {}),
            replace(self.training, **training or {}),
        )


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for squared-error boosting. A positive ``holdout`` enables early stopping."""

    max_trees: int
    holdout: float = 0.0
    patience: int = 20
    depth: int = 3
    learning_rate: float = 0.03
    subsample: float = 0.8
    bins: int = 32
    seed: int = 42


@dataclass(frozen=True)
class NetworkConfig:
    """The sequence model's size and training schedule."""

    hidden_units: int = 16
    max_passes: int = 100
    patience: int = 10
    batch_size: int = 64
    learning_rate: float = 2e-3
    seed: int = 42


DEFAULT_OBJECTIVE = Objective()
DEFAULT_SITE = Site()
DEFAULT_TRAINING = TrainingConfig()
DEFAULT_SETTINGS = Settings()
DEMAND_BOOSTING = BoostingConfig(max_trees=400, holdout=0.15)
RESIDUAL_BOOSTING = BoostingConfig(max_trees=300)
DEFAULT_NETWORK_CONFIG = NetworkConfig()
