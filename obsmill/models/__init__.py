"""Models trained on observations and mirror request history."""
