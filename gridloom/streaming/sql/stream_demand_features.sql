-- The lag and rolling demand features of the day after each series' last message.
WITH histories AS (
    SELECT series_id, max(obs_date) AS last_date, list(peak_demand_mw ORDER BY obs_date DESC) AS mw
    FROM {latest_load}
    GROUP BY series_id
)
SELECT series_id, last_date,
       mw[1] AS lag1, mw[2] AS lag2, mw[3] AS lag3, mw[7] AS lag7, mw[14] AS lag14, mw[30] AS lag30,
       CASE WHEN list_count(mw[:7]) = 7 THEN list_avg(mw[:7]) END AS roll7_mean,
       CASE WHEN list_count(mw[:7]) = 7 THEN list_stddev_samp(mw[:7]) END AS roll7_std,
       CASE WHEN list_count(mw[:30]) = 30 THEN list_avg(mw[:30]) END AS roll30_mean
FROM histories
