"""The JSON-lines interface: parse request lines, process a whole log as one batch, and write the responses."""
