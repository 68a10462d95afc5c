"""Jobs that prepare text for training language models: dedup, filters, mixing, archives, scoring."""
