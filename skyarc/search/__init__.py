"""The four search queries and their variants. Each job processes a table of *probes*, one request per ``seq``."""
