"""Column expressions for JSON access, strings, timestamps, payload codecs and geometry."""
