"""Readers for the raw tables and the stored silver, gold and snapshot tables."""
