"""Models trained on cleaned interactions."""
