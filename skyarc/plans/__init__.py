"""Job execution utilities: size limits, reliable staging, size-checked broadcasts and concurrent branches."""
