"""Spark jobs that turn an e-commerce event log into clean tables, features, models and dashboard tables."""
