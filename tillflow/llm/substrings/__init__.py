"""Exact substring deduplication: remove long repeated byte sequences from a corpus by sorting suffixes per bucket."""

from tillflow.llm.substrings.dedup import remove_repeated_substrings

__all__ = ["remove_repeated_substrings"]
