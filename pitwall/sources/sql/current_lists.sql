-- Each current response of the racing feeds with its list of records.
SELECT response_id, series_id, endpoint,
       request.season, request.round, request.meeting_key, request.session_key,
       CASE WHEN failure IS NOT NULL THEN NULL
            WHEN endpoint = 'results' THEN body -> '$.MRData.RaceTable.Races[0].Results[*]'
            WHEN endpoint IN ('calendar', 'race') THEN body -> '$.MRData.RaceTable.Races[*]'
            ELSE body -> '$[*]' END AS records
FROM {feed_outcomes}
WHERE outcome = 'current'
