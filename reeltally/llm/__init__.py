"""Text preprocessing for LLM training: filtering, deduplication, scanning and data mixing."""
