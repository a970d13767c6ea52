-- Text as a number cut toward zero, or null.
try_cast(trunc({as_number: $value}) AS BIGINT)
