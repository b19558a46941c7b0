"""Incremental versions of the admission jobs over streamed event tables."""
