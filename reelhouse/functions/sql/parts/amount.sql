-- The text $1 as money.
CASE WHEN @number($1) IS NOT NULL THEN TRY_CAST(TRY_CAST($1 AS DECIMAL(38, 18)) AS DECIMAL(20, 2)) END
