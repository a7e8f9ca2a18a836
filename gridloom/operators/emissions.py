"""Carbon emissions by day, year and area, for the actual mix and for renewable scenarios."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.carbon import (
    daily_emissions,
    emissions_intensity,
    scenario_emissions,
    scenario_terms,
)
from gridloom.functions.numeric import round_half_even, percent, sum_or_zero
from gridloom.functions.text import label_or_all
from gridloom.operators.merging import TONNES_PER_MT
from gridloom.operators.revisions import MESSAGE_ORDER, latest_messages
from gridloom.operators.selection import drop_incomplete_rows, filter_to_date_range
from gridloom.schema import (
    AREA,
    DATE,
    GENERATION,
    INTENSITY,
    SERIES,
    SERIES_DAY,
    SHARES,
    TONNES,
    YEAR,
)
from gridloom.settings import EMISSION_FACTORS, SCENARIO_SHIFTS_PP

EMISSION_INPUTS = (GENERATION, *SHARES)


def daily_scenario_column(shift_pp: int) -> str:
    """Return the column name for a scenario's daily emissions in tonnes."""
    return f"emissions_scenario_plus{shift_pp}pp_re"


def yearly_scenario_column(shift_pp: int) -> str:
    """Return the column name for a scenario's yearly emissions in megatonnes."""
    return f"scenario_plus{shift_pp}pp_mt"


def carbon_emissions(
    days: DataFrame,
    shifts_pp: Sequence[int] = SCENARIO_SHIFTS_PP,
    factors: Mapping[str, Column | float] = EMISSION_FACTORS,
) -> DataFrame:
    """Compute daily emissions in tonnes, carbon intensity and emissions under each scenario."""
    tonnes = daily_emissions(factors)
    return days.withColumns(scenario_terms(factors)).select(
        *SERIES_DAY,
        tonnes.alias(TONNES),
        emissions_intensity(tonnes).alias(INTENSITY),
        *(
            scenario_emissions(pp / 100, factors).alias(daily_scenario_column(pp))
            for pp in shifts_pp
        ),
    )


def _mean_intensity() -> Column:
    return round_half_even(F.avg(INTENSITY), 1).alias("mean_intensity_g_per_kwh")


def annual_intensity(daily: DataFrame) -> DataFrame:
    """Compute the unweighted yearly mean of the daily intensities from ``carbon_emissions``."""
    return daily.groupBy(SERIES, F.year(DATE).alias(YEAR)).agg(_mean_intensity())


def annual_emissions(
    daily: DataFrame, shifts_pp: Sequence[int] = SCENARIO_SHIFTS_PP
) -> DataFrame:
    """Aggregate ``carbon_emissions`` output to yearly megatonnes and mean intensity.

    Partial years are not annualized.
    """

    def sum_megatonnes(column: str) -> Column:
        return round_half_even(sum_or_zero(column) / TONNES_PER_MT, 3)

    return daily.groupBy(SERIES, F.year(DATE).alias(YEAR)).agg(
        F.count("*").alias("n_days"),
        sum_megatonnes(TONNES).alias("current_emissions_mt"),
        *(
            sum_megatonnes(daily_scenario_column(shift)).alias(
                yearly_scenario_column(shift)
            )
            for shift in shifts_pp
        ),
        _mean_intensity(),
    )


def scenario_savings(
    annual: DataFrame, shifts_pp: Sequence[int] = SCENARIO_SHIFTS_PP
) -> DataFrame:
    """Compute each scenario's savings in the latest year, for series with at least two years."""
    value_columns = [name for name in annual.columns if name != SERIES]
    latest_year = (
        annual.groupBy(SERIES)
        .agg(
            F.max_by(F.struct(*value_columns), YEAR).alias("latest"),
            F.count("*").alias("n_years"),
        )
        .filter("n_years >= 2")
        .select(SERIES, "latest.*")
    )
    current_mt = F.col("current_emissions_mt")
    savings = [
        (current_mt - F.col(yearly_scenario_column(shift))).alias(
            f"saved_plus{shift}pp_mt"
        )
        for shift in shifts_pp
    ]
    return latest_year.select(SERIES, YEAR, "n_days", current_mt, *savings)


def filter_shiftable_days(days: DataFrame) -> DataFrame:
    """Keep days with complete inputs and solar or wind to scale up, and add ``scenario_terms``."""
    shiftable = drop_incomplete_rows(days, EMISSION_INPUTS).filter(
        "solar_share + wind_share > 0"
    )
    return shiftable.withColumns({YEAR: F.year(DATE), **scenario_terms()})


def scenario_sweep(
    days: DataFrame, shifts_pp: Sequence[int] = range(0, 75, 5)
) -> DataFrame:
    """Compute yearly emissions per area and shift, also as a percentage of the baseline.

    The baseline is the scenario with the smallest shift.
    """
    shift = F.col("shift_pp") / 100.0
    totals = (
        filter_shiftable_days(days)
        .withColumn("shift_pp", F.explode(F.lit(list(shifts_pp))))
        .groupBy(AREA, YEAR, "shift_pp")
        .agg(
            F.count("*").alias("n_days"),
            (F.sum(scenario_emissions(shift)) / TONNES_PER_MT).alias("emissions_mt"),
            F.count_if(F.col("coal_share") <= shift).alias("coal_free_days"),
        )
    )
    baseline = F.first("emissions_mt").over(
        Window.partitionBy(AREA, YEAR).orderBy("shift_pp")
    )
    remaining_pct = percent("emissions_mt", baseline).alias("remaining_pct")
    return totals.select(
        AREA,
        YEAR,
        "shift_pp",
        "n_days",
        "emissions_mt",
        remaining_pct,
        "coal_free_days",
    )


def area_emissions_rollup(days: DataFrame, annual: DataFrame) -> DataFrame:
    """Aggregate emissions by area and year, by area, by year and overall.

    Days are pre-aggregated per series and year, so the cube's four grouping sets expand only
    those rows.
    """
    series_years = (
        drop_incomplete_rows(days, EMISSION_INPUTS)
        .groupBy(AREA, F.year(DATE).alias("report_year"), SERIES)
        .agg(
            F.count("*").alias("n_days"),
            F.sum(daily_emissions()).alias("emissions_tonnes"),
            F.sum(GENERATION).alias(GENERATION),
        )
    )
    sum_columns = ("n_days", "emissions_tonnes", GENERATION)
    cubed = series_years.cube(AREA, "report_year").agg(
        F.count_distinct(SERIES).alias("n_series"),
        *(F.sum(name).alias(name) for name in sum_columns),
    )
    tonnes = F.col("emissions_tonnes")
    return cubed.join(annual, [AREA, "report_year"], "left").select(
        label_or_all(AREA).alias("area_label"),
        label_or_all("report_year").alias("period_name"),
        "n_series",
        *sum_columns,
        emissions_intensity(tonnes).alias("intensity_g_per_kwh"),
        F.try_divide(tonnes, "population").alias("tonnes_per_person"),
    )


def yearly_tonnes(days: DataFrame) -> DataFrame:
    """Sum unrounded tonnes per series and year, returning 0 if all daily emissions are null."""
    by_year = days.groupBy(SERIES, F.year(DATE).alias(YEAR))
    return by_year.agg(sum_or_zero(daily_emissions()).alias("emissions_tonnes"))


def restate_yearly_tonnes(days: DataFrame, load: DataFrame) -> DataFrame:
    """Compute yearly tonnes before and after the load feed, for the affected series and years.

    Totals are recomputed from the daily rows, so reapplying a feed does not double count.
    """
    tonnes = daily_emissions()
    year_start = F.trunc(DATE, "year")
    year_bounds = load.select(
        F.explode(F.array(year_start, F.add_months(year_start, 12) - 1)).alias(DATE)
    )
    stored = filter_to_date_range(days, DATE, year_bounds, DATE).select(
        *SERIES_DAY, tonnes.alias("before"), F.lit(True).alias("is_stored")
    )
    updates = latest_messages(
        load.select(*SERIES_DAY, *MESSAGE_ORDER, tonnes.alias("sent"))
    )
    has_update = F.col("message_id").isNotNull()
    is_stored = F.col("is_stored").isNotNull()
    restated_tonnes = F.when(has_update, F.col("sent")).otherwise(F.col("before"))
    yearly_totals = (
        stored.join(updates, SERIES_DAY, "full")
        .groupBy(SERIES, F.year(DATE).alias(YEAR))
        .agg(
            F.count_if(has_update & is_stored).alias("replaced_days"),
            F.count_if(has_update & ~is_stored).alias("added_days"),
            sum_or_zero("before").alias("before_tonnes"),
            sum_or_zero(restated_tonnes).alias("after_tonnes"),
        )
    )
    return yearly_totals.filter("replaced_days + added_days > 0")
