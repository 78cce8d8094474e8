"""Operational models: adjusted courier ratings, delivery times, low-rating risk and demand."""
