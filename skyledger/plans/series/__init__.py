"""Per-station time series: resampling, smoothing, downsampling and summaries."""
