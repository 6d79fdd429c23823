"""Operational source tables: schemas, readers and ingestion into files."""
