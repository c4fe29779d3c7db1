"""DataFrame-to-DataFrame operators of the analytics jobs."""
