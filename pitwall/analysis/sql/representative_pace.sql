SELECT session_id, driver_id, session_median_ms,
       count(*) FILTER (kept) AS kept_laps, count(*) FILTER (NOT kept) AS slow_laps,
       avg(lap_time_ms) FILTER (kept) AS avg_lap_time_ms,
       stddev_samp(lap_time_ms) FILTER (kept) AS stddev_ms
FROM (
    SELECT *, quantile_disc(lap_time_ms, 0.5) OVER (PARTITION BY session_id) AS session_median_ms,
           100 * lap_time_ms <= 107 * session_median_ms AS kept
    FROM {first_copies}
    WHERE lap_time_ms IS NOT NULL
)
GROUP BY ALL
