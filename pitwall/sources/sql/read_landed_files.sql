SELECT o.series_id, o.endpoint, count(*) AS response_count, count(failure) AS unreadable_count,
       count(l.response_id) AS current_count,
       coalesce(sum(len(records)), 0)::BIGINT AS record_count,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM {feed_outcomes} o LEFT JOIN {current_lists} l ON o.response_id = l.response_id
GROUP BY ALL
