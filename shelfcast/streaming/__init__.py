"""Streaming jobs that update tables incrementally. Every job restarts without losing or duplicating rows."""
