"""DataFrame transformations.

Unless documented otherwise, a daily input DataFrame has one row per series and date, with missing
values as nulls, as returned by ``sources.tables.read_daily_table``.
"""
