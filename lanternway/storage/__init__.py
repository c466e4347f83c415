"""Parquet tables that jobs can rewrite safely, and the star schema built on them."""
