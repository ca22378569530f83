"""Data sources and sinks: the broker, Bronze, versioned tables and scratch space."""
