-- Text as a finite double, or null.
CASE WHEN regexp_full_match({stripped: $value}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(try_cast({stripped: $value} AS DOUBLE))
     THEN try_cast({stripped: $value} AS DOUBLE) END
