"""Training, persistence, inference and evaluation for disruption index models."""
