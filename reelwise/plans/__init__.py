"""Batch jobs that validate their input, run operators and publish tables to a directory."""
