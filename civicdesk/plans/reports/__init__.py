"""The five standard reports built from the store."""
