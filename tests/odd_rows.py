"""Hand-built input tables covering edge cases. All rows and file contents are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gridloom.schema import (
    DEMAND,
    GENERATION,
    HUMIDITY,
    INDICATORS,
    INPUT_TABLES,
    IRRADIANCE,
    LOAD,
    MEASURES,
    PRECIPITATION,
    SHARES,
    TEMPERATURE,
    WEATHER,
    WIND_SPEED,
)

NAN = math.nan
START_DATE = date(2023, 11, 20)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_input_table(name: str, rows: list[dict | tuple]) -> pa.Table:
    """Build an Arrow table in an input table's schema. Dict rows may omit columns; tuples may not."""
    column_types = INPUT_TABLES[name]
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema({c: _ARROW_TYPES[t] for c, t in column_types.items()})
    )


def write_tables(folder: Path, **tables: list[dict | tuple]) -> str:
    """Write input tables to a folder as Parquet files and return the folder's path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_input_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def day(offset: int) -> date:
    """Return the date `offset` days after `START_DATE`."""
    return START_DATE + timedelta(offset)


def make_timestamp(offset: int, hour: int = 6) -> datetime:
    """Return the timestamp at the given hour, `offset` days after `START_DATE`."""
    return datetime(
        START_DATE.year, START_DATE.month, START_DATE.day, hour
    ) + timedelta(offset)


def generate_history(
    series_id: int, n_days: int, area_id: int = 901, first: int = 0, **overrides
) -> list[dict]:
    """Generate clean daily rows whose demand has a trend, seasonality, weekend dips and noise."""
    rng = random.Random(series_id)
    rows = []
    for offset in range(first, first + n_days):
        seasonality = math.sin(math.tau * offset / 365.25)
        is_weekend = day(offset).weekday() >= 5
        base_demand = 9000 + 0.4 * offset + 700 * seasonality - 600 * is_weekend
        demand = round(base_demand + rng.gauss(0, 80), 1)
        solar_share = round(rng.uniform(0.05, 0.2), 4)
        measures = {
            TEMPERATURE: round(29 + 5 * seasonality + rng.gauss(0, 1.5), 2),
            HUMIDITY: round(rng.uniform(40, 90), 2),
            PRECIPITATION: round(max(rng.gauss(0, 5), 0), 2),
            WIND_SPEED: round(rng.uniform(1, 10), 2),
            IRRADIANCE: round(rng.uniform(2, 8), 3),
            **dict(
                zip(LOAD, (demand * 18, round(demand * rng.uniform(17, 19), 1), demand))
            ),
            **dict(
                zip(SHARES, (0.7 - solar_share, 0.08, 0.07, 0.05, solar_share, 0.1))
            ),
            **dict.fromkeys(INDICATORS, float(day(offset).year)),
        }
        keys = {"series_id": series_id, "area_id": area_id, "obs_date": day(offset)}
        rows.append(keys | measures | overrides)
    return rows


def _make_shares(*values: float | None) -> dict:
    return dict(zip(SHARES, values, strict=True))


def _make_daily_rows() -> list[dict]:
    dirty_rows = generate_history(1, 1000)
    for index, overrides in {
        0: dict.fromkeys(MEASURES),
        100: {DEMAND: NAN, PRECIPITATION: None},
        101: {DEMAND: None, "population": None},
        870: {HUMIDITY: NAN},
        900: {DEMAND: 0.0},
        950: {IRRADIANCE: None},
        951: {WIND_SPEED: NAN, "coal_share": None},
        999: {TEMPERATURE: None, GENERATION: NAN},
    }.items():
        dirty_rows[index] |= overrides
    del dirty_rows[920:937], dirty_rows[300]

    linear_rows = [
        row | {DEMAND: 5000.0 + 2 * i}
        for i, row in enumerate(generate_history(3, 800, 903))
    ]
    near_constant_rows = generate_history(
        4, 800, 904, **{DEMAND: 8000.0, HUMIDITY: 55.5}
    )
    near_constant_rows[200][DEMAND] = 8000.1

    no_sun_or_wind = {IRRADIANCE: 0.0, WIND_SPEED: 0.5}
    boundary_cases = [
        {DEMAND: 0.0, GENERATION: 0.0},
        {DEMAND: -50.0, IRRADIANCE: -1.0},
        {DEMAND: 1200.0},
        {DEMAND: 3400.0, WIND_SPEED: 26.0},
        *({DEMAND: mw, **no_sun_or_wind} for mw in (3499.0, 3500.0, 13550.0, 13551.0)),
        _make_shares(0, 0, 0, 0, 0, 0),
        _make_shares(0.05, 0.1, 0.1, 0.1, 0.35, 0.3),
        {DEMAND: 10964.5},
    ]
    return [
        *dirty_rows,
        *[dirty_rows[-5]] * 500,
        *generate_history(2, 800, 902, **{DEMAND: 8000.1}),
        *linear_rows,
        *near_constant_rows,
        *generate_history(-5, 1),
        *generate_history(6, 37),
        *generate_history(7, 40),
        *generate_history(8, 50, **dict.fromkeys(MEASURES)),
        *generate_history(9, 20),
        *generate_history(9, 20, 905, first=400),
        *(
            row | overrides
            for row, overrides in zip(
                generate_history(10, len(boundary_cases), 905), boundary_cases
            )
        ),
        *generate_history(
            11, 60, 906, **no_sun_or_wind, **_make_shares(0.8, 0.1, 0.05, 0.05, 0, 0)
        ),
        *generate_history(12, 60, 907, **_make_shares(0.012, 0, 0, 0.968, 0.02, 0)),
        *generate_history(13, 30, 907, **{GENERATION: 0.0, DEMAND: 0.0}),
    ]


def _make_messages(measures: tuple[str, ...], first: int, missing: float) -> list[dict]:
    daily_rows = [
        *generate_history(1, 50, first=first),
        *generate_history(20, 9, first=first),
        *generate_history(20, 3, first=first + 60),
        *generate_history(21, 2, first=first * 2),
    ]
    messages = [
        {name: row[name] for name in ("series_id", "obs_date", *measures)}
        | {
            "message_id": 10**9 + i,
            "received_at": make_timestamp((row["obs_date"] - START_DATE).days + 1),
        }
        for i, row in enumerate(daily_rows)
    ]

    def make_revision(index: int, id_offset: int, delay_days: int, **overrides) -> dict:
        row = messages[index]
        metadata = {"message_id": row["message_id"] + id_offset}
        return (
            row
            | metadata
            | {"received_at": row["received_at"] + timedelta(delay_days)}
            | overrides
        )

    return [
        make_revision(10, -500, 2, **dict.fromkeys(measures, 0.0)),
        make_revision(11, 500, 0, **dict.fromkeys(measures, 7.0)),
        make_revision(12, -500, 0, **dict.fromkeys(measures, 8.0)),
        *messages,
        make_revision(13, 500, 3, **dict.fromkeys(measures)),
        make_revision(14, 500, 13, **{measures[2]: missing}),
        make_revision(15, 500, 14, **{measures[0]: NAN}),
        make_revision(16, 500, 400, **{measures[-1]: None}),
        make_revision(17, 500, 0, obs_date=None),
        make_revision(18, 500, 0, obs_date=None, series_id=22),
        *[messages[10]] * 40,
    ]


def _make_daily_files() -> list[tuple]:
    # Deliberately malformed CSV contents.
    file_contents = {
        (1, "merged"): "date,peak_demand_mw,note\n2024-01-01,1,a\n2024-01-02,2\n\n"
        "2024-01-03,3,a,b\n2024-01-04\ndate,peak_demand_mw,note\n2024-02-30,5\n2024-1-5,6\n"
        "0000-01-01,7\n   \n 2024-01-06 , +8.5e1 ,é\n2024-01-06T00,9\n2024-01-02,22",
        (1, "train"): " , peak_demand_mw ,Coal_Share\r\n2024-01-02,1e999,1\r\n\r\n"
        "2024-01-01,.5,1\r\n",
        (
            1,
            "val",
        ): "peak_demand_mw,date\n1f,2024-01-02\n0x1p3,2024-01-04\n5.,2024-01-04\n7\n",
        (
            1,
            "test",
        ): ",date,wind_share\nx,2024-01-01,NaN\n,2024-01-06,\t1\n,2024-01-07,1 2\n",
        (2, "merged"): None,
        (2, "train"): "",
        (2, "val"): "date,peak_demand_mw",
        (
            2,
            "test",
        ): "date,population\n2024-03-01,-0\n2024-03-02,Infinity\n2024-03-03,4\r",
        (3, "train"): "\n2024-01-01\n2024-01-02,5\n",
        (4, "train"): "\n",
        (-5, "val"): "day,peak_demand_mw\n2024-01-01,1\n",
        (-5, "Test / ü_1"): "date,peak_demand_mw\n2024-01-01,1\n",
    }
    return [
        (10**9 + i, series_id, role, make_timestamp(i % 2), text)
        for i, ((series_id, role), text) in enumerate(file_contents.items())
    ]


def _make_leaderboard_files() -> list[tuple]:
    # Deliberately malformed CSV contents.
    file_contents = {
        (1, "reports"): ', MAPE ,"RMSE",R2\r\n"a, ""b""",2,"3.5", 0.9 ,extra\r\n\r\n'
        " padded ,2,1e999\r\n,1.5\r\nplain,4%,NaN,x\r\nplain,7,8,9\r\nPlain\r\n"
        + '"'
        + 'long, ""name"" ' * 2000
        + '",9',
        (1, "root"): ",MAPE\nhidden,0.1\n",
        (2, "reports"): "",
        (2, "root"): ",MAPE\nhidden,0.1\n",
        (3, "root"): "model,MAE,MAPE\nsecond,1,3\nfirst,1,3\n",
        (4, "reports"): None,
        (6, "Reports"): ",MAPE\nwrong folder,1\n",
    }
    return [
        (10**9 + i, *key, text) for i, (key, text) in enumerate(file_contents.items())
    ]


def _make_forecast_log() -> list[tuple]:
    def make_run(
        run_number, series_id, model_name, issue_offset, target_offset, predictions
    ) -> list[tuple]:
        run_fields = (
            10**9 + run_number,
            series_id,
            model_name,
            make_timestamp(issue_offset, hour=23),
        )
        return [
            (*run_fields, day(target_offset + i), value)
            for i, value in enumerate(predictions)
        ]

    week_forecast = [9000.0 + 37.3 * i for i in range(7)]
    model_names = [
        "plain",
        " padded ",
        'a, "b"',
        "",
        "two\r\nlines",
        "back\\slash",
        "#需要",
    ]
    return [
        *(
            row
            for i, name in enumerate(model_names)
            for row in make_run(i, 1, name, 985, 990, week_forecast)
        ),
        *make_run(10, 1, "plain", 986, 992, [None, NAN, 9500.0, *week_forecast]),
        *make_run(11, 1, "plain", 986, 994, [9100.0]) * 30,
        *make_run(12, 1, "zero", 890, 898, week_forecast),
        *make_run(13, 2, "flat", 700, 701, week_forecast),
        *make_run(14, 1, "halves", 990, 1136, [9000.1, 9000.9, 9001.4, 9001.6]),
        *make_run(15, 1, "from nothing", 990, 1137, [0.2, 30000.0]),
        *make_run(16, 30, "no history", 990, 991, [None, 1.0]),
        *make_run(17, 30, "no history", 990, 1020, [None]),
        *make_run(18, 8, "no weather", 0, 1, week_forecast),
    ]


def _make_fleet_units() -> list[tuple]:
    units = [
        (1, " Coal ", 3000.0, 900.0, 1000.0, 6000.0),
        (1, "gas", 3000.0, 900.0, 0.0, 3000.0),
        (1, "gas", 3016.0, 897.0, 100.0, 100.0),
        (1, "SOLAR", 2000.0, 40.0, 2000.0, 5000.0),
        (1, "wind", 2000.0, 10.0, 0.0, 4000.0),
        *[(6, "hydro", 1000.0, 20.0, 10.0, 250.0)] * 45,
        (7, "nuclear", 2800.0, 12.0, 900.0, 800.0),
        (8, "coal", 3500.0, 950.0, 0.0, 20000.0),
        (9, "coal", 3500.0, 950.0, 0.0, 20000.0),
        (10, "coal", 3500.0, 950.0, 3500.0, 13550.0),
        (30, "coal", 3500.0, 950.0, 0.0, 1.0),
    ]
    return [(10**9 - i, *unit) for i, unit in enumerate(units)]


def make_edge_case_tables() -> dict[str, list]:
    """Return rows for all nine input tables, with IDs that do not collide with the sample tables."""
    return {
        "grid_daily": _make_daily_rows()[::-1],
        "weather_feed": _make_messages(WEATHER, 975, missing=-999.0),
        "load_feed": _make_messages((*LOAD, *SHARES), 980, missing=NAN),
        "series_registry": [
            (1, 902, "moved", 0.0, NAN, 120.0, None),
            (20, 901, None, 100.0, 200.0, None, 0.2),
        ],
        "annual_indicators": [
            (901, 2024, 10.0, NAN, None, 1.0, 3e6),
            (901, 2026, 12.0, 6.0, 4.0, 2.0, 0.0),
            (902, 2026, 0.0, 0.0, 0.0, 0.0, 7e6),
        ],
        "fleet_units": _make_fleet_units(),
        "dataset_files": _make_daily_files(),
        "leaderboard_files": _make_leaderboard_files(),
        "forecast_log": _make_forecast_log(),
    }
