"""Training-data operators: search, filtering, deduplication, mixing and packing of text corpora."""
