"""DataFrame-to-DataFrame operators: profiling, cleaning, exploration, features, models."""
