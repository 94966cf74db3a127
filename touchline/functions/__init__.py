"""functions of the touchline library."""
