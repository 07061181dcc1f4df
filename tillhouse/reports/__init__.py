"""Read-only reports over source files or lakehouse tables."""
