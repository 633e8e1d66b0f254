"""Composed jobs: batch detectors and jobs over folders of record tables."""
