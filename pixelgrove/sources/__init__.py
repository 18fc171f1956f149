"""Readers and writers for directory trees, tables, neural networks and reports."""
