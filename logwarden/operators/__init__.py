"""Time-series counts, statistics, detectors, threshold rules, alerts and reports."""
