"""Readers for the meter feed: the typed table and landed raw text files."""
