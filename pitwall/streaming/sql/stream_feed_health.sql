SELECT endpoint, fetched_at::DATE AS fetch_day, count(*) AS response_count,
       count(*) FILTER (http_status IS NULL) AS timeout_count,
       count(*) FILTER (http_status <> 200) AS error_count,
       count(*) FILTER (outcome IN ('malformed', 'wrong_shape')) AS bad_body_count,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM {feed_outcomes}
GROUP BY ALL
