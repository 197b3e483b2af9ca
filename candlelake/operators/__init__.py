"""General-purpose DataFrame operators that handle data skew, so no task has to hold all rows of a hot key."""
