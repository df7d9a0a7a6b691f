"""Readers for the library's input tables and landed files."""
