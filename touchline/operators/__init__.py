"""operators of the touchline library."""
