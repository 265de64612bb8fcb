"""Batch pipeline stages. Stages exchange data only through the project's store."""
