"""Readers and writers: explicit schemas, CSV files, run folders, checkpoints and published tables."""
