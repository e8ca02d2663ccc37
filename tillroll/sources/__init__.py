"""Readers for stored shop tables and landed text files."""
