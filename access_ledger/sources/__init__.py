"""Readers for the catalog exports and the raw listing responses."""
