"""Model evaluation: error reports, hyperparameter searches and experiments."""
