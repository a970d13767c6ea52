WITH charts(chart, plotted) AS (
    SELECT 'pace_ranking', list(avg_lap_time_sec) FROM {pace_ranking}
    UNION ALL SELECT 'temp_vs_lap', list(avg_lap_time_sec) FROM {temp_vs_lap}
    UNION ALL SELECT 'compound_share', list(lap_count) FROM {compound_share}
    UNION ALL SELECT 'top_movers', list(positions_gained) FROM {top_movers}
    UNION ALL SELECT 'lap_progression', list(lap_time_sec) FROM {lap_progression}
)
SELECT chart, coalesce(len(plotted), 0) AS row_count, list_min(plotted) AS min_value,
       list_max(plotted) AS max_value, list_sum(plotted) AS total_value
FROM charts
