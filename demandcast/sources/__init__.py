"""Readers and writers: file catalog, transaction feeds, dimensions, CSV text."""
