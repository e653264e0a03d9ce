"""Feature encoding, hold-out split, forest training and batch scoring."""
