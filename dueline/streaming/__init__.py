"""Structured Streaming jobs that keep tables and live views current as data arrives."""
