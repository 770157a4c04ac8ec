"""Request volume analysis by time and location."""
