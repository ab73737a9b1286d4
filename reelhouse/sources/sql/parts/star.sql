-- The fact with the names behind its keys.
(SELECT f.*, language_code, status
 FROM @fact f LEFT JOIN dim_language l ON l.id = dim_language_id LEFT JOIN dim_status s ON s.id = dim_status_id)
