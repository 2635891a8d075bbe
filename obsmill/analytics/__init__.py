"""Station and weather analytics built on the observation table."""
