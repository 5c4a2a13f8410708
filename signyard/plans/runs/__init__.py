"""Monitor cleaning and profile runs using their logs and the run history."""
