-- Text without the white space around it, or null if nothing is left.
nullif(regexp_replace($value, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), '')
