"""DataFrame-to-DataFrame operators of the load, the checks and the analytics."""
