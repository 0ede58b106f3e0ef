"""Table operators: profiling, cleaning, statistics, features, encoding, scaling, splits, models."""
