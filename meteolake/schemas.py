"""Schemas of the payload and of the Silver and Gold tables."""

from pyspark.sql import types as T

# The typed view of one observation document; every other field is ignored.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("dt", T.LongType()),
    T.StructField("main", T.StructType([
        T.StructField("temp", T.DoubleType()),
        T.StructField("humidity", T.IntegerType()),
    ])),
    T.StructField("weather", T.ArrayType(T.StructType([
        T.StructField("description", T.StringType()),
    ]))),
    T.StructField("cod", T.IntegerType()),
])

# The same with what identifies and locates the station, and further measures.
STATION_SCHEMA = T.StructType([
    *[f for f in PAYLOAD_SCHEMA.fields if f.name != "main"],
    T.StructField("main", T.StructType([
        *PAYLOAD_SCHEMA["main"].dataType.fields,
        T.StructField("pressure", T.IntegerType()),
    ])),
    T.StructField("id", T.LongType()),
    T.StructField("coord", T.StructType([
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ])),
    T.StructField("sys", T.StructType([T.StructField("country", T.StringType())])),
    T.StructField("timezone", T.IntegerType()),
    T.StructField("wind", T.StructType([T.StructField("speed", T.DoubleType())])),
    T.StructField("visibility", T.IntegerType()),
])

# Columns of a message as a topic source returns it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Silver written by the streaming job: date parts are of the arrival time.
SILVER_STREAM_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("sky_condition", T.StringType()),
    T.StructField("actual_weather_time", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])

# Silver written by the gated batch job: date parts are of the observation.
SILVER_BATCH_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.LongType()),
    T.StructField("sky_condition", T.StringType()),
    T.StructField("observation_time", T.TimestampType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])

HOURLY_GOLD_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("report_hour", T.TimestampType()),
    T.StructField("avg_temp", T.DoubleType()),
    T.StructField("max_temp", T.DoubleType()),
    T.StructField("min_temp", T.DoubleType()),
    T.StructField("max_humidity", T.IntegerType()),
    T.StructField("total_measurements", T.LongType()),
    T.StructField("current_sky", T.StringType()),
])

DAILY_GOLD_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("avg_temp", T.DoubleType()),
    T.StructField("max_temp", T.DoubleType()),
    T.StructField("min_temp", T.DoubleType()),
    T.StructField("avg_humidity", T.DoubleType()),
    T.StructField("measurements_count", T.LongType()),
])

# A landed raw document, as the landing area stores it.
RAW_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("last_modified", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("body", T.StringType()),
])

SILVER_PARTITIONS = ("year", "month", "day", "city")
