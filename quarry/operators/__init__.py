"""Reusable DataFrame operators, each a composition of built-in Spark operations."""
