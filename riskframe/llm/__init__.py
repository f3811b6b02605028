"""Text corpus preparation for LLM training: filtering, deduplication, redaction, formatting and tokenization."""
