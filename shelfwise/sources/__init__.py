"""Raw feed schemas, loaders and writers, and table publishing."""
