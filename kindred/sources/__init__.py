"""Readers and writers: CSV dumps, XML exports, the event topic, the landing zone and tables."""
