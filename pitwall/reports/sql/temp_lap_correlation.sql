SELECT series_id, count(race_id) AS race_count,
       CASE WHEN count(race_id) < 2 THEN 0
            WHEN count(DISTINCT avg_temperature_c) > 1 AND count(DISTINCT avg_lap_time_ms) > 1
            THEN corr(avg_temperature_c, avg_lap_time_ms) END AS correlation
FROM (SELECT DISTINCT series_id FROM races) LEFT JOIN {temp_vs_lap} USING (series_id)
GROUP BY ALL
