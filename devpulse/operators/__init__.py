"""DataFrame-to-DataFrame models and building blocks."""
