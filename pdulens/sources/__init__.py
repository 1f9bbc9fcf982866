"""Readers for the stored tables, capture files and broker topics."""
