"""Rating prediction models: an ensemble of two boosted models and baselines for comparison."""
