"""DataFrame transformations for a music collection."""
