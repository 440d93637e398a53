"""The boosted-tree purchase model: fitting, early stopping, scoring and experiments."""
