"""DataFrame-to-DataFrame operators: cleaning, queue ranking and matching."""
