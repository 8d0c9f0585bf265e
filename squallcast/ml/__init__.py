"""Training, model selection, persistence and inference for extreme event classifiers."""
