"""Readers and parsers for raw landed data: accident files, web pages and API responses."""

import sys

from pyspark import cloudpickle

# Pickle the ZIP, CSV and HTML helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
