"""Sources and sinks: raw readers, CSV, stored layer tables and their layouts."""
