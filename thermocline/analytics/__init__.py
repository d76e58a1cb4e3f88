"""Reports on clean readings: fleet summaries, distributions, incidents and time series."""
