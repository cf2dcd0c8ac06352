"""Readers and writers for trip files, tables, results and saved models."""
