-- Each distinct response of the racing feeds with its outcome.
SELECT *, coalesce(failure, CASE WHEN row_number() OVER (
           PARTITION BY series_id, endpoint, request, failure
           ORDER BY fetched_at DESC, response_id DESC
       ) = 1 THEN 'current' ELSE 'superseded' END) AS outcome
FROM (
    SELECT DISTINCT *, CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
        WHEN json_type(body) <> if(endpoint IN ('calendar', 'race', 'results'), 'OBJECT', 'ARRAY')
            THEN 'wrong_shape'
    END AS failure
    FROM feed_responses
)
