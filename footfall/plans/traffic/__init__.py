"""Departures and security flow by area."""
