"""Request analytics by lot, address and geographic location."""
