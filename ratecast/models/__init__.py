"""Scalers, classifiers, and the bundles that store them together."""
