"""Byte-level BPE as a streaming transducer: encodes text to token IDs and decodes them in bounded memory."""

from tillflow.llm.bpe.operators import decode_tokens, encode_texts

__all__ = ["decode_tokens", "encode_texts"]
