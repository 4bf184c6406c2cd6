"""DataFrame transformations, independent of storage locations and the current time."""
