"""Readers for the bank's source tables and storage for job outputs."""
