-- Silver rows of the landed documents whose whole batch passed (DuckDB).
WITH files AS (
    SELECT object_key, date_trunc('hour', last_modified) AS batch_id, body
    FROM raw_weather_files WHERE NOT ends_with(object_key, '/')
), docs AS (
    SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS d FROM files
), parsed AS (
    SELECT object_key, batch_id, d IS NOT NULL AS parsed_ok,
        json_extract_string(d, '$.name') AS city,
        CASE WHEN json_type(d, '$.dt') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(d, '$.dt') AS BIGINT) END AS dt,
        CASE WHEN json_type(d, '$.main') = 'OBJECT' AND json_type(d, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN CAST(json_extract(d, '$.main.temp') AS DOUBLE) END AS temperature,
        CASE WHEN json_type(d, '$.main') = 'OBJECT' AND json_type(d, '$.main.humidity') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract(d, '$.main.humidity') AS INTEGER) END AS humidity,
        CASE WHEN json_type(d, '$.weather') = 'ARRAY' THEN json_extract_string(d, '$.weather[0].description') END AS sky_condition
    FROM docs
), checked AS (
    SELECT *, CASE WHEN NOT parsed_ok THEN 'unparseable'
                   WHEN city IS NULL OR temperature IS NULL OR humidity IS NULL OR sky_condition IS NULL THEN 'null_field'
                   WHEN temperature < -70 OR temperature > 70 OR isnan(temperature) THEN 'out_of_range' END AS defect
    FROM parsed
), verdicts AS (
    SELECT batch_id, count(defect) = 0 AS passed FROM checked GROUP BY batch_id
)
SELECT object_key, c.batch_id, city, temperature, humidity, sky_condition,
       CAST(to_timestamp(dt) AS TIMESTAMP) AS observation_time,
       CAST(year(to_timestamp(dt)) AS INTEGER) AS year, CAST(month(to_timestamp(dt)) AS INTEGER) AS month,
       CAST(day(to_timestamp(dt)) AS INTEGER) AS day
FROM checked c JOIN verdicts v ON c.batch_id = v.batch_id WHERE passed
