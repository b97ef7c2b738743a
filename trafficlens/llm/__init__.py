"""Training-data preparation for language models: scoring, de-duplication, mixing, packing and formatting of texts."""
