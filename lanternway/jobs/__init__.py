"""Batch jobs that load the warehouse and publish results.

Every job can be safely interrupted and rerun: writes become visible only when complete, and loads
are idempotent.
"""
