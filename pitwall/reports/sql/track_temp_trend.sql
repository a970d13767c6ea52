SELECT circuit_id, count(*) AS session_count,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept
FROM (
    SELECT circuit_id, session_id, track_temp AS x, avg(lap_time_ms) / 1000 AS y
    FROM lap_times JOIN race_sessions USING (session_id) JOIN races USING (race_id)
    GROUP BY ALL
)
WHERE circuit_id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
GROUP BY ALL
