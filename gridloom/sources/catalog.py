"""Output tables published by the batch jobs, and their upstream dependencies."""

from dataclasses import replace

from gridloom.operators.merging import CORRECTION_HISTORY
from gridloom.operators.metrics import SCORES
from gridloom.schema import GENERATION, MEASURES, SHARES, double_columns
from gridloom.sources.outputs import Table

# Lineage keys a table can depend on: the current version of the folder's daily table, its base
# version before any refresh, the planning assumptions, and the training config fields.
DAYS = "days"
BASE_DAYS = "base_days"
PLANNING = "planning"
SPLIT_FRACTION_KEYS = ("train_fraction", "val_fraction")
TRAINING_KEYS = ("horizon", *SPLIT_FRACTION_KEYS)

_PLANNING_DEPS = (DAYS, PLANNING)
_TRAINING_DEPS = (DAYS, *TRAINING_KEYS)

_SERIES_DAY_DDL = "series_id bigint, obs_date date"
_MEASURES_DDL = double_columns(MEASURES)
_SCORES_DDL = double_columns(SCORES)

# Data preparation
MERGED_DAILY = Table("merged_daily")
IMPUTED_DAILY = Table("imputed_daily")
CORRECTED_DAILY = Table(
    "corrected_daily",
    f"{_SERIES_DAY_DDL}, area_id bigint, change_type string, {_MEASURES_DDL}, "
    + ", ".join(f"{name} {dtype}" for name, dtype in CORRECTION_HISTORY.items()),
    part="year(obs_date)",
    made_from=(BASE_DAYS,),
)
CSV_FILES = Table("csv_files")
INGESTED_DAILY = Table(
    "ingested_daily",
    f"file_id bigint, line_no int, series_id bigint, file_role string, obs_date date, {_MEASURES_DDL}",
    divided_by="file_role",
)
SPLIT_DAYS = Table(
    "splits",
    f"{_SERIES_DAY_DDL}, area_id bigint, split_name string, {_MEASURES_DDL}",
    "csv",
    divided_by="split_name",
    made_from=(DAYS, *SPLIT_FRACTION_KEYS),
    amendable=True,
)
SPLIT_SPANS = Table("split_spans", made_from=SPLIT_DAYS.made_from, amendable=True)
QUALITY_REPORT = Table("quality_report", made_from=(DAYS,))


def history_audit(table_origin: str) -> Table:
    """Return the table holding the latest audit of an input, refreshed or imported daily table."""
    return Table(f"history_audit/{table_origin}", made_from=(DAYS,))


# Quarantine tables; each row includes its rejection reason
REJECTED_LINES = Table("quarantine/rejected_lines")
REJECTED_CSV_LINES = Table("quarantine/rejected_csv_lines")
MISNAMED_LEADERBOARDS = Table("quarantine/misnamed_leaderboards")
UNDATED_MESSAGES = Table("quarantine/undated_messages")
UNDATED_UPDATES = Table("quarantine/undated_updates")
UNDATED_CORRECTIONS = Table("quarantine/undated_corrections")

# Models. Each row is tens of kilobytes and Parquet is read in batches of thousands of rows, so
# rows per file are capped to bound reader memory.
BOOSTED_MODEL = Table("boosted_model", rows_per_file=512, made_from=_TRAINING_DEPS)
HYBRID_MODEL = Table("hybrid_model", rows_per_file=512, made_from=_TRAINING_DEPS)
SEQUENCE_MODEL = Table("sequence_model", rows_per_file=512, made_from=_TRAINING_DEPS)

_BOOSTED_DEPS = (DAYS, BOOSTED_MODEL)
_HYBRID_DEPS = (DAYS, HYBRID_MODEL)
_SEQUENCE_DEPS = (DAYS, SEQUENCE_MODEL)

# Forecasting
BASELINE_COMPARISON = Table("baseline_comparison", made_from=_TRAINING_DEPS)
BASELINE_COMPARISON_CSV = Table(
    "baseline_comparison_csv",
    f"series_id bigint, model_name string, n_pairs bigint, {_SCORES_DDL}",
    "csv",
    made_from=_TRAINING_DEPS,
)
LEADERBOARD = Table(
    "leaderboard",
    f"series_id bigint, model_name string, change_type string, {_SCORES_DDL}",
    "csv",
    free_text=True,
    made_from=_TRAINING_DEPS,
)
UPDATED_LEADERBOARD = replace(LEADERBOARD, name="updated_leaderboard", made_from=())
LEADERBOARD_LINES = Table(
    "leaderboard_lines",
    f"series_id bigint, line_no int, folder string, model_name string, {_SCORES_DDL}",
)
SEASONAL_COEFFICIENTS = Table("seasonal_coefficients", made_from=_TRAINING_DEPS)
BOOSTED_PREDICTIONS = Table("boosted_predictions", made_from=_BOOSTED_DEPS)
BOOSTED_METRICS = Table("boosted_metrics", made_from=(*_TRAINING_DEPS, BOOSTED_MODEL))
HYBRID_PREDICTIONS = Table("hybrid_predictions", made_from=_HYBRID_DEPS)
HYBRID_METRICS = Table("hybrid_metrics", made_from=(*_TRAINING_DEPS, HYBRID_MODEL))
SEQUENCE_PREDICTIONS = Table("sequence_predictions", made_from=_SEQUENCE_DEPS)
SEQUENCE_METRICS = Table(
    "sequence_metrics", made_from=(*_TRAINING_DEPS, SEQUENCE_MODEL)
)
MODEL_COMPARISON = Table(
    "model_comparison",
    made_from=(*_TRAINING_DEPS, BOOSTED_MODEL, HYBRID_MODEL, SEQUENCE_MODEL),
)
FEATURE_IMPORTANCE = Table("feature_importance", made_from=_BOOSTED_DEPS)
TOP_FEATURES = Table("top_features", made_from=_BOOSTED_DEPS)
RESIDUAL_IMPORTANCE = Table("residual_importance", made_from=_HYBRID_DEPS)
SEQUENCE_ATTRIBUTION = Table("sequence_attribution", made_from=_SEQUENCE_DEPS)
WEEK_AHEAD = Table("week_ahead", made_from=_HYBRID_DEPS)
RELOAD_CHECK = Table("reload_check", made_from=_HYBRID_DEPS)
FUTURE_DEMAND = Table("future_demand", made_from=(BASE_DAYS, *_HYBRID_DEPS))
FUTURE_DEMAND_SUMMARY = Table("future_demand_summary", made_from=_HYBRID_DEPS)
WEATHER_FORECAST = Table("forecast_on_weather", made_from=_HYBRID_DEPS)
WEATHER_FORECAST_METRICS = Table(
    "forecast_on_weather_metrics", made_from=(WEATHER_FORECAST,)
)

# Renewables, carbon and dispatch
POTENTIALS = Table(
    "renewable_potential",
    f"{_SERIES_DAY_DDL}, solar_potential_mw double, wind_potential_mw double, renewable_potential_mw double,"
    " peak_demand_mw double, demand_gap_mw double",
    made_from=_PLANNING_DEPS,
    amendable=True,
)
DAILY_EMISSIONS = Table(
    "daily_emissions",
    f"{_SERIES_DAY_DDL}, grid_emissions_tonnes double, emissions_intensity_g_per_kwh double,"
    " emissions_scenario_plus10pp_re double, emissions_scenario_plus20pp_re double",
    made_from=_PLANNING_DEPS,
    amendable=True,
)
ANNUAL_EMISSIONS = Table(
    "annual_emissions",
    "series_id bigint, obs_year int, n_days bigint, current_emissions_mt double,"
    " scenario_plus10pp_mt double, scenario_plus20pp_mt double, mean_intensity_g_per_kwh double",
    "csv",
    made_from=_PLANNING_DEPS,
    amendable=True,
)
YEARLY_TONNES = Table(
    "yearly_tonnes",
    "series_id bigint, obs_year int, emissions_tonnes double",
    part="obs_year",
    made_from=(BASE_DAYS,),
)
RESTATEMENT_MESSAGES = Table(
    "restating_messages",
    f"{_SERIES_DAY_DDL}, received_at timestamp_ntz, message_id bigint, "
    + double_columns([GENERATION, *SHARES]),
    part="year(obs_date)",
)
RESTATEMENTS = Table("restatements", made_from=(BASE_DAYS,))
OPTIMAL_MIX = Table("optimal_mix", made_from=_PLANNING_DEPS)
NAIVE_MIX = Table("naive_mix", made_from=_PLANNING_DEPS)
DISPATCH_SAVINGS = Table("dispatch_savings", made_from=_PLANNING_DEPS)

# Dispatch plans based on the hybrid model's forecasts
_HYBRID_PLAN_DEPENDENCIES = (*_PLANNING_DEPS, HYBRID_MODEL)
PLANNED_MIX = Table("planned_mix", made_from=_HYBRID_PLAN_DEPENDENCIES)
PLANNED_NAIVE_MIX = Table("planned_naive_mix", made_from=_HYBRID_PLAN_DEPENDENCIES)
PLANNED_SAVINGS = Table("planned_savings", made_from=_HYBRID_PLAN_DEPENDENCIES)
FUTURE_MIX = Table("future_mix", made_from=_HYBRID_PLAN_DEPENDENCIES)
FUTURE_PLAN = Table("future_generation_plan", made_from=_HYBRID_PLAN_DEPENDENCIES)
