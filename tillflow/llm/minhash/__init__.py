"""Near-duplicate document detection using an inverted-index join on MinHash signature coordinates."""

from tillflow.llm.minhash.dedup import group_near_duplicates

__all__ = ["group_near_duplicates"]
