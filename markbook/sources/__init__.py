"""Schemas, readers and writers for the grading book and its feeds."""
