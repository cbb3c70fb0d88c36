"""Small models trained on the stores and persisted so that new records can be scored without retraining."""
