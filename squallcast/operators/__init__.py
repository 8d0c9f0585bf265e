"""DataFrame transformations: cleaning, windows, thresholds, alert decisions, reports and evaluation."""
