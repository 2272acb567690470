"""Network-wide airspace analytics: path crossings, aircraft positions and traffic density."""
