"""DataFrame transformations that write no output other than scratch tables."""
