"""Gazetteer reports and models built on top of the operators."""
