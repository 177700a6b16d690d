"""Data sources and sinks: exports, the store, reports and scratch space."""
