"""DataFrame-to-DataFrame transformations that operate on the whole meter fleet."""
