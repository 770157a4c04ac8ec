"""Individual load and report steps that can be run standalone to inspect their output."""
