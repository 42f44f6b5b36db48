"""Column-level building blocks: flags, timestamps, exchange rates and measures."""
