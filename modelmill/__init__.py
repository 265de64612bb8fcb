"""Tabular machine learning on Spark, from raw tables to monitored predictions."""
