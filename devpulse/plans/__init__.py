"""Entry points that run several models in order: transform, test, extract, report."""
