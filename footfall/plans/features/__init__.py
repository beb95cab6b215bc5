"""The model feature table and its individual components."""
