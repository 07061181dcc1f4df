"""Source data readers and atomic table writes."""
