"""Readers with explicit schemas, event parsing and table storage."""
