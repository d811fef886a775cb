"""Parsing, file-level validation and history analysis for delivered files."""
