-- Offset range, rows and missing offsets per topic partition (DuckDB).
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS messages,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM weather_messages GROUP BY ALL
