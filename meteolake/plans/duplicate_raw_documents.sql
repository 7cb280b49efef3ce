-- Landed bodies stored under two or more keys (DuckDB).
SELECT min(object_key) AS first_key, count(*) AS copies, max(object_key) AS last_key
FROM raw_weather_files
WHERE NOT ends_with(object_key, '/') AND body IS NOT NULL AND body <> ''
GROUP BY body HAVING count(*) >= 2
