"""Random forest model of accident severity: features, training, evaluation and inference."""
