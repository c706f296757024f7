"""Data sources and sinks: source tables, staged files and warehouse tables."""
