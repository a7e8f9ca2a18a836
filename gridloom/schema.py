"""Column names shared by all jobs, and the declared schemas of the input tables.

A *series* is one power grid with a daily history; an *area* is the region that contains it.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

SERIES = "series_id"
AREA = "area_id"
DATE = "obs_date"
YEAR = "obs_year"
WEEK = "week_end"
SPLIT = "split_name"
MODEL = "model_name"
SERIES_DAY = [SERIES, DATE]

TEMPERATURE = "temperature_2m_c"
HUMIDITY = "humidity_2m_pct"
PRECIPITATION = "precipitation_mm"
WIND_SPEED = "wind_speed_10m_ms"
IRRADIANCE = "solar_irradiance_kwh_m2"
GENERATION = "generation_mwh"
DEMAND = "peak_demand_mw"

TARGET = "target"
TARGET_DATE = "target_date"
FORECAST_DATE = "forecast_date"
FORECAST = "predicted_peak_demand_mw"
ACTUAL = "actual_mw"
PREDICTED = "predicted_mw"

SOLAR_POTENTIAL = "solar_potential_mw"
WIND_POTENTIAL = "wind_potential_mw"
RENEWABLE_POTENTIAL = "renewable_potential_mw"
DEMAND_GAP = "demand_gap_mw"
TONNES = "grid_emissions_tonnes"
INTENSITY = "emissions_intensity_g_per_kwh"

SPLITS = ("train", "val", "test")
ENERGY_SOURCES = ("coal", "gas", "hydro", "nuclear", "solar", "wind")

WEATHER = (TEMPERATURE, HUMIDITY, PRECIPITATION, WIND_SPEED, IRRADIANCE)
LOAD = ("demand_mwh", GENERATION, DEMAND)
SHARES = tuple(f"{source}_share" for source in ENERGY_SOURCES)
ANNUAL_FIGURES = (
    "owid_co2",
    "owid_coal_co2",
    "owid_oil_co2",
    "owid_gas_co2",
    "population",
)
CO2_PER_CAPITA = "owid_co2_per_capita"
INDICATORS = (*ANNUAL_FIGURES, CO2_PER_CAPITA)
MEASURES = (*WEATHER, *LOAD, *SHARES, *INDICATORS)


def _double_fields(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, "double")


_MESSAGE_FIELDS = {
    "message_id": "bigint",
    SERIES: "bigint",
    DATE: "date",
    "received_at": "timestamp_ntz",
}

INPUT_TABLES = {
    "grid_daily": {
        SERIES: "bigint",
        DATE: "date",
        AREA: "bigint",
        **_double_fields(*MEASURES),
    },
    "weather_feed": {**_MESSAGE_FIELDS, **_double_fields(*WEATHER)},
    "load_feed": {**_MESSAGE_FIELDS, **_double_fields(*LOAD, *SHARES)},
    "series_registry": {
        SERIES: "bigint",
        AREA: "bigint",
        "series_name": "string",
        **_double_fields(
            "solar_installed_mw", "wind_installed_mw", "hub_height_m", "shear_alpha"
        ),
    },
    "annual_indicators": {
        AREA: "bigint",
        "report_year": "int",
        **_double_fields(*ANNUAL_FIGURES),
    },
    "fleet_units": {
        "unit_id": "bigint",
        SERIES: "bigint",
        "energy_source": "string",
        **_double_fields("cost_per_mwh", "g_per_kwh", "min_mw", "max_mw"),
    },
    "dataset_files": {
        "file_id": "bigint",
        SERIES: "bigint",
        "file_role": "string",
        "received_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "leaderboard_files": {
        "file_id": "bigint",
        SERIES: "bigint",
        "folder": "string",
        "csv_text": "string",
    },
    "forecast_log": {
        "run_id": "bigint",
        SERIES: "bigint",
        MODEL: "string",
        "issued_at": "timestamp_ntz",
        TARGET_DATE: "date",
        FORECAST: "double",
    },
}


def double_columns(columns: Iterable[str]) -> str:
    """Return a DDL schema string that declares each column as a double."""
    return ", ".join(f"{name} double" for name in columns)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    df: DataFrame, columns: Iterable[str], input_name: str = "the input"
) -> None:
    """Fail fast with an error that lists every required column missing from ``df``."""
    existing_cols = set(df.columns)
    missing_cols = [
        name for name in dict.fromkeys(columns) if name not in existing_cols
    ]
    if missing_cols:
        raise MissingColumnsError(
            f"{input_name} lacks required columns: {', '.join(missing_cols)}"
        )
