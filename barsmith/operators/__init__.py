"""DataFrame-to-DataFrame operators over bars, ticks, trades and telemetry."""
