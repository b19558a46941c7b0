"""Readers and writers for the clinical source tables and the training-set exchange files."""
