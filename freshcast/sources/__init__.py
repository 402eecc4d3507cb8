"""Readers of stored tables and files, parsers of uploaded and legacy text, and writers."""
