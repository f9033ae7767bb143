"""Data sources and sinks: input tables, message logs and result stores."""
