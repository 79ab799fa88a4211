"""Sources: the stage folder, its lines, the delimited parser and the feed's tables."""
