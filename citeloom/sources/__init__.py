"""Data sources and sinks: snapshot mirrors, raw lines, table folders and scratch space."""
