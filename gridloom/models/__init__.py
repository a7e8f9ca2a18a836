"""Peak demand forecasting models.

One model is trained per series, and the fitted models form a DataFrame with one row per series.
They therefore scale out with the data, are saved as Parquet and are never collected to the driver.
"""
