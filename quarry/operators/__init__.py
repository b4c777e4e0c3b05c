"""DataFrame-to-DataFrame operators for text, trips and matrices."""
