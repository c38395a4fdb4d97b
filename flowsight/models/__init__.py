"""Feature preparation, training, scoring and evaluation of the tunnel classifier."""
