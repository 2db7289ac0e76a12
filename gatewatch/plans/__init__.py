"""Query plans over stored tables (batch) and whole jobs with their sinks."""
