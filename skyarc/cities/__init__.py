"""City-level traffic analytics: overflight exposure and nearest airports and routes."""
