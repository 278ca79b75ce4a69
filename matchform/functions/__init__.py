"""Scalar column expressions: points, outcomes, calendar codes, probabilities."""
