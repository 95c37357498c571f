"""Jobs that clean, deduplicate, tokenise and pack text for training language models."""
