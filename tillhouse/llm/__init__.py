"""LLM text preprocessing: extraction, archives, filtering, near-duplicate detection, scoring and tokenization."""
