"""Tables for exploring the readings."""
