"""DataFrame-to-DataFrame operators over quotes, ticks, bars and logs."""
