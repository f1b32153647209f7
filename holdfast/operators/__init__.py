"""DataFrame-to-DataFrame operators: cleaning, sessions, features, labels, splits and metrics."""
