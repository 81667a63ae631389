"""Readers for the stored tables, the API payload parser and the history source."""
