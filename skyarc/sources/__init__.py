"""Sources and sinks: input tables, request files, and the segment store."""
