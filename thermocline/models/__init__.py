"""Per-machine and fleet-wide models trained on cleaned readings."""
