WITH results AS (FROM race_results JOIN races USING (race_id) WHERE position IS NOT NULL),
totals AS (
    SELECT series_id, season, t.round, driver_id, sum(coalesce(points, 0)) AS points_to_date,
           count(*) FILTER (position = 1) AS wins_to_date
    FROM (SELECT DISTINCT series_id, season, round FROM results) t
    JOIN results r USING (series_id, season)
    WHERE r.round <= t.round
    GROUP BY ALL
)
SELECT *, rank() OVER (standings ORDER BY points_to_date DESC, wins_to_date DESC) AS standing,
       max(points_to_date) OVER standings - points_to_date AS gap_to_leader
FROM totals
WINDOW standings AS (PARTITION BY series_id, season, round)
