SELECT series_id, season,
       CASE WHEN positions_gained > 5 THEN 'major_gain'
            WHEN positions_gained BETWEEN 1 AND 5 THEN 'minor_gain'
            WHEN positions_gained = 0 THEN 'no_change'
            WHEN positions_gained BETWEEN -5 AND -1 THEN 'minor_loss'
            ELSE 'major_loss' END AS band,
       count(*) AS result_count, sum(positions_gained)::BIGINT AS net_positions
FROM {grid_vs_finish}
GROUP BY ALL
