"""Readers and writers of the tables and logs the pipelines work on."""
