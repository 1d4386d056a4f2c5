"""Readers and writers: CSV exports, GeoJSON maps, JDBC databases, partitioned Parquet."""
