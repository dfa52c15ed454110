"""Metrics and analyses of clean data. `payments` always means completed clean transactions."""
