"""Market reports on supply, price drivers and slow-moving inventory."""
