"""Main text extraction from web pages, based on the line-block text distribution."""

from tillflow.llm.extraction.line_blocks import extract_main_text

__all__ = ["extract_main_text"]
