"""Readers and writers for input tables, API responses, landed files, uploads and stored tables."""
