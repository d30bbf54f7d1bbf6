"""Sources and sinks: typed table scans, change feeds and delimited files."""
