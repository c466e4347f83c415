"""Models trained on the accident fact tables."""
