"""Readers and writers for feed documents, CSV exports, stage tables and keyed tables."""
