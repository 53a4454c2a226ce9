"""Detect and redact PII using fixed patterns and a gradient-boosted tree classifier for candidate spans."""

from tillflow.llm.pii.patterns import CERTAIN_KINDS
from tillflow.llm.pii.redaction import fit_span_model, redact_personal_data

__all__ = ["CERTAIN_KINDS", "fit_span_model", "redact_personal_data"]
