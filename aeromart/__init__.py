"""A flight-operations data warehouse on Apache Spark."""
