"""Readers and writers: CSV exports, published datasets and partitioned catalog tables."""
