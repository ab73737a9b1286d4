-- The double $1, or null for NaN and the infinities.
CASE WHEN isfinite($1) THEN $1 END
