SELECT 'feed_responses' AS table_name, response_id, outcome FROM {feed_outcomes}
UNION ALL
SELECT 'weather_responses', response_id, outcome FROM {weather_outcomes}
