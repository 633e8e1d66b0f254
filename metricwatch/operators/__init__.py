"""DataFrame -> DataFrame operators: parsing, statistics, scoring, windows, baselines."""
