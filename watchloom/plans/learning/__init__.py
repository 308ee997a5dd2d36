"""Machine learning detectors and classifiers."""
