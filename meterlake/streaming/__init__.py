"""Streaming tables that recover from restarts and accept arbitrarily late reads."""
