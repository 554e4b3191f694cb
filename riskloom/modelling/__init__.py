"""Training, tuning and selecting default-risk models with MLlib."""
