-- Message values delivered more than once, byte for byte (DuckDB).
SELECT arg_min("partition", ("partition", "offset")) AS "partition",
       arg_min("offset", ("partition", "offset")) AS "offset",
       count(*) AS copies, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM weather_messages GROUP BY value HAVING count(*) >= 2
