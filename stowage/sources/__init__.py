"""Sources and sinks: manifest tables, raw CSV line exports, prediction files."""
