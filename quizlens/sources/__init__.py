"""Readers and writers: the answer log, settings tables, CSV files, uploads and models."""
