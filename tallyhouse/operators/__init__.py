"""DataFrame-to-DataFrame transformations. They are independent of storage paths, though a few use scratch space."""
