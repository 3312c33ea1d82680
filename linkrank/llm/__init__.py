"""Training-data operators: fingerprints, chat formatting, quality scoring,
mixing, WARC archives, sharding, near-duplicates, decontamination, URL lists
and token counts. Each module holds one operator."""
