"""Models trained on the stored requests."""
