SELECT snapshot_date, count(*) FILTER (adult) AS true_rows, count(*) FILTER (NOT adult) AS false_rows,
       count(*) - count(@text(adult_text)) AS missing_rows,
       count(@text(adult_text)) - count(adult) AS unreadable_rows, unreadable_rows = 0 AS written
FROM @refined(raw_movies, row_id) GROUP BY snapshot_date
