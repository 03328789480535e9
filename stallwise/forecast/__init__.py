"""Revenue forecasting and the daily time series used for training."""
