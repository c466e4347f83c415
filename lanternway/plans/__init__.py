"""Analyses implemented as DataFrame transformations. They do not publish their output."""
