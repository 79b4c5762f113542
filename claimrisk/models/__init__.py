"""Severity models: fitting, scoring, run records and a file-based model registry."""
