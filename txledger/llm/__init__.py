"""Operators that prepare text corpora for training language models: archives,
language and quality filters, de-duplication, mixing, packing and token files."""
