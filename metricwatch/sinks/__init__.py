"""Sinks: alert topics and folders, alert store, raw archive, console."""
