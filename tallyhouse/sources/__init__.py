"""Readers for raw tables, extracts and landing directories, all with explicit schemas."""
