"""Distributed operators that Spark lacks: geodesic joins, pattern joins, and skew-tolerant ordered scans."""
