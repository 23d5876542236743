"""Runnable jobs: each reads a folder of tables and returns its result DataFrame."""
