"""Reading the processor reports and writing published tables."""
