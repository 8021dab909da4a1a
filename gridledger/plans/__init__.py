"""Jobs that build models and store them: one at a time, all at once, or incrementally."""
