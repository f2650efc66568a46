"""Readers and writers: Parquet tables, text files, catalog tables, Kafka, JDBC."""
