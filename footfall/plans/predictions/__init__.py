"""Model-based scoring, segmentation and forecasting."""
