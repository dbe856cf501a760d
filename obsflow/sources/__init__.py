"""Readers for the telemetry tables and the raw topic."""
