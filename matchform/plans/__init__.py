"""Composite jobs: the feature job, model training and scoring, analysis."""
