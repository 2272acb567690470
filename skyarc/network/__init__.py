"""Graph algorithms on the flight network, implemented as iterative joins over traffic aggregated into links."""
