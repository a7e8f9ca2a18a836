-- The columns that a file must hold to be trained on.
SELECT ['date', 'temperature_2m_c', 'humidity_2m_pct', 'precipitation_mm', 'wind_speed_10m_ms',
        'solar_irradiance_kwh_m2', 'peak_demand_mw', 'demand_mwh', 'generation_mwh',
        'coal_share', 'solar_share', 'wind_share']
