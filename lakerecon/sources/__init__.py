"""Readers and writers: table images, lake CSV files, source databases and the report store."""
