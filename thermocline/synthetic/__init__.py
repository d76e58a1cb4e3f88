"""Synthetic test data at any scale: generate a feed or inject known faults into a real table."""
