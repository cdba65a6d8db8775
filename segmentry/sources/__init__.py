"""Readers and writers for source extracts, CSV files, landing files and warehouse tables."""
