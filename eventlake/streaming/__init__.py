"""Structured Streaming: record sources, the per-minute CDN traffic jobs,
streaming node liveness and the raw per-minute archive."""
