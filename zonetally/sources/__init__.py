"""Readers for input tables and delivered files, and writers for job outputs."""
