"""DataFrame transformations with explicit keys and ordering."""
