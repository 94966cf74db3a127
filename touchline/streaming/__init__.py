"""streaming of the touchline library."""
