"""Readers with declared schemas, restartable stage storage and report sinks."""
