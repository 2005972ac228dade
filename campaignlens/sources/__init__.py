"""Readers, declared schemas and committed folder writes."""
