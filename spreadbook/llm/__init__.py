"""Operators that prepare text for training language models: selection, de-duplication, packing and storage."""
