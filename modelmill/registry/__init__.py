"""Training runs, model versions and promotions."""
