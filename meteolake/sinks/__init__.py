"""Writers: Silver and Gold Parquet, the landing area, the topic and JDBC."""
