"""The four core outputs: alerts, minute averages, humidity attention and 7-day baselines."""
