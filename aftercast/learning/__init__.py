"""Lightweight, deterministic models trained on historical data."""
