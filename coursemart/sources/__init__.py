"""Data sources and sinks: extracts, databases, stored tables and exports."""
