SELECT panel, place, label, figure::DECIMAL(38, 2) AS figure
FROM (SELECT unnest(['movies', 'revenue', 'avg_rating', 'languages']) AS panel, 1 AS place, NULL AS label,
             unnest([movies, revenue, avg_rating::DECIMAL(38, 2), languages]) AS figure
      FROM (@headline_totals)
      UNION ALL SELECT 'top_profit', place, title, profit FROM (@top_profit)
      UNION ALL SELECT 'revenue_by_language', place, language_code, revenue FROM (@revenue_by_language)
      UNION ALL SELECT 'rating_by_language', place, language_code, avg_rating::DECIMAL(38, 2) FROM (@rating_by_language)
      UNION ALL SELECT 'top_popularity', place, title, popularity::DECIMAL(38, 2) FROM (@top_popularity))
