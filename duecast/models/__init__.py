"""Training, tuning, persistence and scoring for the per-segment default models."""
