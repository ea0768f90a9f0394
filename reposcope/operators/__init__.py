"""Reusable DataFrame operators the query plans are built from."""
