"""Data sources: tables, directories, topics and a synthetic data generator."""
