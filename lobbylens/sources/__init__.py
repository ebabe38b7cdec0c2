"""Readers, writers and persisted tables. All schemas are explicit, never inferred."""
