"""Incremental maintenance of clean tables from streams of appended feed files."""
