"""File streams of messages with exactly-once output."""
