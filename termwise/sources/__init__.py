"""Readers and writers for raw tables, CSV exports, saved stages, reports and the run log."""
