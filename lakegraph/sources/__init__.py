"""Sources and sinks: raw extracts, CSV scans and the layered table store."""
