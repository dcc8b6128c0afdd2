"""DataFrame operators: preparation, market, time series, profiles, fuzzy matching, models."""
