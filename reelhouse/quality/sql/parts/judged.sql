-- Each cell of the relation $1 under each rule on its column. Ids must be unique within $2.
(SELECT *, rule_id IN (2, 5, 14) OR (rule_id NOT IN (1, 4) AND present) AS is_evaluated,
        is_evaluated AND NOT coalesce(CASE
          WHEN rule_id IN (2, 5, 14) THEN present
          WHEN rule_id = 3 THEN count(whole) OVER (PARTITION BY $2, rule_id, whole) = 1
          WHEN rule_id = 6 THEN year(@date(cell)) BETWEEN 1800 AND 2050
          WHEN rule_id IN (7, 8) THEN number IS NOT NULL
          WHEN rule_id = 9 THEN number BETWEEN 0 AND 10
          WHEN rule_id IN (10, 13) THEN number >= 0
          WHEN rule_id IN (11, 12) THEN whole IS NOT NULL
          WHEN rule_id = 15 THEN regexp_full_match(cell, '[a-z]{2}')
          WHEN rule_id = 16 THEN cell IN ('Rumored', 'Planned', 'In Production', 'Post Production', 'Released', 'Canceled')
          ELSE true END, false) AS offends
 FROM (SELECT *, @text(cell) IS NOT NULL AS present, @number(cell) AS number, @whole(cell) AS whole FROM $1)
 JOIN @rules USING (column_name))
