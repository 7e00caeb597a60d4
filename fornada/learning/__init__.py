"""ML models for product materials, forecasts, segmentation, repeat purchases and recommendations."""
