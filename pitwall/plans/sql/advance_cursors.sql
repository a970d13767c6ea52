WITH pending AS {pending_rounds},
blocks AS (
    SELECT series_id, if(endpoint IN ('results', 'weather'), endpoint, 'timing') AS source,
           min([season, round]) AS blocked
    FROM {missing_requests}
    WHERE endpoint NOT IN ('calendar', 'meetings', 'race')
    GROUP BY ALL
), moves AS (
    SELECT series_id, source, blocked,
           max([season, round]) FILTER (
               (blocked IS NULL OR [season, round] < blocked) AND (source <> 'results' OR was_run)
           ) AS reached
    FROM pending LEFT JOIN blocks USING (series_id, source)
    LEFT JOIN (SELECT DISTINCT series_id, season, round, true AS was_run FROM {scan_race_results})
    USING (series_id, season, round)
    GROUP BY ALL
)
SELECT series_id, source, coalesce(reached[1], last_season) AS last_season,
       coalesce(reached[2], last_round) AS last_round, reached IS NOT NULL AS moved,
       blocked[1] AS blocked_season, blocked[2] AS blocked_round
FROM moves LEFT JOIN {load_progress} USING (series_id, source)
