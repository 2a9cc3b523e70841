"""Readers and writers for input tables, result tables, databases, text files and scratch data."""
