SELECT compound_id, compound, lap_count, 100 * lap_count / sum(lap_count) OVER () AS share_pct,
       row_number() OVER (ORDER BY lap_count DESC, compound_id) AS share_rank
FROM {tyre_performance}
