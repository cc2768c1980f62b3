"""Readers and writers for trips, reports, intermediate data and mutable tables."""
