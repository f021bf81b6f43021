"""DataFrame transforms, usable on batch tables and on streaming DataFrames alike."""
