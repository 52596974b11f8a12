"""Training, persistence, scoring and explanation of fraud models."""
