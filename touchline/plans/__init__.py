"""plans of the touchline library."""
