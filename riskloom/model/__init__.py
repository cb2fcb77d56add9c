"""Gradient-boosted trees on MLlib: presets, cross-validated training, scoring and feature selection."""
