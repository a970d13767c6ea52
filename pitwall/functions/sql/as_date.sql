-- Text as a real date, or null.
CASE WHEN regexp_full_match({stripped: $value}, '\d{4}[-/]\d\d?[-/]\d\d?')
    AND $value NOT LIKE '%0000%'
     THEN try_strptime({stripped: $value}, ['%Y-%m-%d', '%Y/%m/%d'])::DATE
     WHEN regexp_full_match({stripped: $value}, '\d\d?[-/]\d\d?[-/]\d{4}')
         AND $value NOT LIKE '%0000%'
     THEN try_strptime({stripped: $value}, ['%d-%m-%Y', '%d/%m/%Y'])::DATE END
