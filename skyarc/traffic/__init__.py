"""Reports on stored traffic: summaries, movements over time, connections, data quality and sketches."""
