"""Text corpus preparation for language model training: filtering, deduplication and packing."""
