"""Readers for the raw tables, files, logs and change feeds the jobs consume."""
