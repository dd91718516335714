"""Table writers whose reruns and restarts leave the same table."""
