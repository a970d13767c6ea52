SELECT series_id, count(*) AS race_count,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
       min(x) AS min_temperature_c, max(x) AS max_temperature_c
FROM (SELECT series_id, avg_temperature_c AS x, avg_lap_time_sec AS y FROM {temp_vs_lap})
GROUP BY ALL
