"""Structured Streaming jobs: continuously maintained product verdicts and route-hour tap counts."""
