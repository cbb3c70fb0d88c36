"""DataFrame operators shared across jobs, including skew handling that spreads hot keys over multiple tasks."""
