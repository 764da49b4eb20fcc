"""Spark ML models that serve as alternatives to the fixed rules."""
