"""Training-data operators: fingerprints, near-duplicates, packing, URL rules, quality and
language models, chat formatting, page extraction, vector search and byte-pair encoding."""
