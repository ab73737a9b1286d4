SELECT snapshot_date, column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_dev,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value,
       CASE WHEN value_count < 3 THEN NULL WHEN min_value = max_value THEN 0
            ELSE avg(centred ** 3) / avg(centred ** 2) ** 1.5 * sqrt(value_count * (value_count - 1)) / (value_count - 2)
       END AS skewness
FROM (SELECT *, x - avg(x) OVER (PARTITION BY snapshot_date, column_name) AS centred FROM @silver_numbers)
GROUP BY snapshot_date, column_name
