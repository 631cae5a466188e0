"""Data access and storage: declared schemas, input tables, staged files and the layered warehouse."""
