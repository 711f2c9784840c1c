"""Sources and sinks: sheet exports, sheet-dialect CSV and versioned tables."""
