"""Readers for typed tables and raw deliveries, and a writer for the predictions file."""
