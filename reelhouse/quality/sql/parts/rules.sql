-- The raw suite: each rule's column and required percentage.
(FROM (VALUES (1, 'id', 100), (2, 'id', 100), (3, 'id', 100), (4, 'title', 100), (5, 'title', 100),
              (6, 'release_date', 99), (7, 'vote_average', 100), (8, 'popularity', 100), (9, 'vote_average', 99),
              (10, 'vote_count', 100), (11, 'revenue', 100), (12, 'vote_count', 100), (13, 'budget', 100),
              (14, 'original_language', 100), (15, 'original_language', 98), (16, 'status', 90), (17, 'genres', 100),
              (18, 'production_companies', 100), (19, 'production_countries', 100)) rules(rule_id, column_name, required))
