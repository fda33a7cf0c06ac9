"""Readers: the project's tables, CSV files and folders, and delivered CSV lines."""
