"""Full and incremental loads of the data mart."""
