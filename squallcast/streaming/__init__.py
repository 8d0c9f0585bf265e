"""Structured Streaming jobs that keep tables and alerts up to date as data arrives."""
