-- Each series' mean potential, emissions and dispatch savings with its own site and units.
WITH sites AS (
    SELECT series_id,
           if(isnan(COLUMNS('installed|height|shear')), NULL, COLUMNS('installed|height|shear'))
    FROM series_registry
), sited AS (
    SELECT *,
           wind_speed_10m_ms * pow(coalesce(hub_height_m, 80) / 10, coalesce(shear_alpha, 0.14)) AS v,
           CASE WHEN solar_irradiance_kwh_m2 IS NOT NULL
                THEN coalesce(solar_installed_mw, 6000)
                     * 0.8 * least(greatest(solar_irradiance_kwh_m2 / 5.5, 0), 1.3) END AS solar,
           coalesce(wind_installed_mw, 10000)
           * CASE WHEN v BETWEEN 3 AND 25 THEN pow((least(v, 12) - 3) / 9, 3) ELSE 0 END AS wind
    FROM {days} LEFT JOIN sites USING (series_id)
), units AS (
    SELECT series_id, lower(trim(energy_source, ' ')) AS energy_source,
           sum(max_mw * cost_per_mwh) / sum(max_mw) AS own_cost,
           sum(max_mw * g_per_kwh) / sum(max_mw) AS own_factor,
           sum(min_mw) AS own_min, greatest(sum(max_mw), own_min) AS own_max
    FROM fleet_units
    WHERE max_mw > 0
    GROUP BY series_id, lower(trim(energy_source, ' '))
), sources AS (
    SELECT series_id, energy_source,
           coalesce(own_cost, cost) AS price, coalesce(own_factor, factor) AS grams,
           has_units AND max_mw IS NOT NULL AS is_own,
           if(is_own, coalesce(own_min, 0), min_mw) AS low,
           if(is_own, coalesce(own_max, 0), max_mw) AS high
    FROM (SELECT series_id, series_id IN (SELECT series_id FROM fleet_units) AS has_units, standard.*
          FROM (SELECT DISTINCT series_id FROM sited), {source_catalog} AS standard)
    LEFT JOIN units USING (series_id, energy_source)
), offers AS (
    SELECT *, generation_mwh * grams / 1000 * CASE energy_source
               WHEN 'coal' THEN coal_share WHEN 'gas' THEN gas_share WHEN 'hydro' THEN hydro_share
               WHEN 'nuclear' THEN nuclear_share WHEN 'solar' THEN solar_share ELSE wind_share
               END AS tonnes,
           CASE energy_source WHEN 'solar' THEN solar WHEN 'wind' THEN wind ELSE high - low END AS room
    FROM sited JOIN sources USING (series_id)
), filled AS (
    SELECT *, peak_demand_mw - sum(low) OVER whole_day AS spare,
           low + greatest(least(spare - (sum(room) OVER turn - room), room), 0) AS optimal,
           low + if(energy_source = 'coal', spare, 0) AS naive
    FROM offers
    WINDOW whole_day AS (PARTITION BY series_id, obs_date),
           turn AS (whole_day ORDER BY round(3 * price + 16 * grams, 6), energy_source)
), daily AS (
    SELECT series_id, obs_date, max(solar + wind) AS renewable,
           if(count(tonnes) = 6, sum(tonnes), NULL) AS emitted,
           obs_date >= max(obs_date) OVER (PARTITION BY series_id) - 90 AS recent,
           coalesce(count(room) = 6 AND max(spare) BETWEEN 0 AND sum(room), false) AS feasible,
           24 * sum(optimal * price) AS cost_1, 24 * sum(naive * price) AS cost_2,
           24 * sum(optimal * grams) / 1000 AS tonnes_1, 24 * sum(naive * grams) / 1000 AS tonnes_2
    FROM filled
    GROUP BY series_id, obs_date
)
SELECT series_id, avg(renewable) AS mean_renewable_mw, sum(emitted) AS history_tonnes,
       count(*) FILTER (recent) AS n_days, count(*) FILTER (recent AND feasible) AS feasible_days,
       sum(cost_1) FILTER (recent AND feasible) AS optimal_cost,
       sum(cost_2) FILTER (recent AND feasible) AS naive_cost,
       sum(tonnes_1) FILTER (recent AND feasible) AS optimal_tonnes,
       sum(tonnes_2) FILTER (recent AND feasible) AS naive_tonnes,
       100 * (1 - optimal_cost / nullif(naive_cost, 0)) AS cost_saving_pct,
       100 * (1 - optimal_tonnes / nullif(naive_tonnes, 0)) AS emissions_saving_pct
FROM daily
GROUP BY series_id
