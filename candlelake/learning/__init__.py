"""Machine learning on Silver bars: forecasting, clustering and anomaly ranking of likely provider errors."""
