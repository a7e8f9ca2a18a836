"""Calendar and Fourier seasonality features derived from a date."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25
SATURDAY = 5


def week_end(date: Column | str) -> Column:
    """Return the Sunday that ends the date's Monday-to-Sunday week."""
    return F.next_day(F.date_sub(date, 1), "Sunday")


def calendar_features(date: Column | str) -> dict[str, Column]:
    """Return year, month, day of year, day of week (Monday is 0) and a 0/1 weekend flag."""
    weekday = F.weekday(date)
    return {
        "year": F.year(date),
        "month": F.month(date),
        "dayofyear": F.dayofyear(date),
        "dayofweek": weekday,
        "is_weekend": (weekday >= SATURDAY).cast("int"),
    }


def fourier_features(date: Column | str) -> dict[str, Column]:
    """Return annual, semiannual and weekly sine and cosine terms, named by their period in days."""
    annual_angle = F.dayofyear(date) * math.tau / DAYS_PER_YEAR
    angles = {
        365: annual_angle,
        182: annual_angle * 2,
        7: F.weekday(date) * math.tau / 7,
    }
    return {
        f"{name}{period}": trig_fn(angle)
        for period, angle in angles.items()
        for name, trig_fn in (("sin", F.sin), ("cos", F.cos))
    }
