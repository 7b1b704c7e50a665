"""Whole queries over the tracker log, the shop lists and the catalogue."""
