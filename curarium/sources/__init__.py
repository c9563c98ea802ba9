"""Readers and sinks: input tables, CSV and JSON files, versioned outputs and object stores."""
