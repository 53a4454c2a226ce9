"""Near-duplicate detection for embeddings using an exact metric range join."""

from tillflow.llm.embeddings.dedup import link_embeddings

__all__ = ["link_embeddings"]
