"""Reading landed feeds and reading/writing stored tables."""
