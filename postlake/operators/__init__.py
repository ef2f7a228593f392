"""DataFrame -> DataFrame operators: typing, dedup, cleaning, upserts, sampling, sequences, profiles."""
