WITH cars AS (
    SELECT *, if(driver_code IS NULL, driver_number, first_value(driver_number) OVER (
               PARTITION BY series_id, driver_code ORDER BY session_key, pos
           )) AS fallback_number
    FROM {scan_session_drivers}
    WHERE session_key IS NOT NULL AND driver_number IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY series_id, session_key, driver_number ORDER BY pos DESC) = 1
)
SELECT c.series_id, session_key, driver_number, driver_code,
       coalesce(by_code.api_driver_id, 'timing_' || fallback_number) AS api_driver_id,
       coalesce(by_code.driver_id, by_number.driver_id) AS driver_id,
       CASE WHEN by_code.driver_id IS NOT NULL THEN 'code'
            WHEN by_number.driver_id IS NOT NULL THEN 'number' ELSE 'new' END AS matched_by
FROM cars c
LEFT JOIN drivers by_code ON by_code.series_id = c.series_id AND by_code.code = c.driver_code
LEFT JOIN drivers by_number
  ON by_number.series_id = c.series_id AND by_number.api_driver_id = 'timing_' || fallback_number
QUALIFY row_number() OVER (
    PARTITION BY c.series_id, session_key, driver_number
    ORDER BY by_code.driver_id, by_number.driver_id
) = 1
