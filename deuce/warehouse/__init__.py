"""Stored tables: a Spark catalog database of Parquet tables."""

__all__ = []
