"""Sources and sinks: stored tables, landing files and batch readers."""
