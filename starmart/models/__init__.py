"""Models trained on the sales data: segmentation, forecasting, scoring and recommendations."""
