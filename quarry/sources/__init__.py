"""Readers and writers: declared table schemas and file format round trips."""
