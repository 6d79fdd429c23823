"""Parquet tables and scratch space on the cluster's file system."""
