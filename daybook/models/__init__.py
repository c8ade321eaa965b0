"""Models trained on warehouse data for forecasting, scoring, segmentation and recommendation."""
