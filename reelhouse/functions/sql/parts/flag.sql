-- The text $1 as a boolean.
CASE WHEN lower($1) IN ('true', '1', '1.0') THEN true WHEN lower($1) IN ('false', '0', '0.0') THEN false END
