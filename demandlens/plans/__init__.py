"""Named jobs over the six raw feeds, each a function of (spark, data folder)."""
