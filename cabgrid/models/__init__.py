"""Trip models. Each is trained on aggregates of the full training set, without sampling."""
