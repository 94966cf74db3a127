"""sources of the touchline library."""
