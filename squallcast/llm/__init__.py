"""Text preprocessing for LLM training: extraction, archives, deduplication, filtering, tokenization and search.

Each operator selects only the columns it needs, so extra input columns cannot cause name collisions. Empty input
produces empty output, and null text is treated as an empty string.
"""
