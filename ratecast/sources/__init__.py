"""Readers and writers for input tables, landing directories, CSV and JSON files, and incrementally updated tables."""
