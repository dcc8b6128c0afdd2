"""Raw feed schemas, readers and writers, and committed output layers."""
