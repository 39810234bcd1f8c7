"""Sources and sinks: delivered CSV files, parsed record tables, layer tables."""
