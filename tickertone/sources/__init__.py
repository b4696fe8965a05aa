"""Data sources and sinks: input tables, data lake layers and shared scratch storage."""
