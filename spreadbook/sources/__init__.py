"""Readers and writers of the platform tables."""
