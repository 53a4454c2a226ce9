"""Word-level language identification using a linear-chain conditional random field (CRF)."""

from tillflow.llm.language.identification import fit_language_model, identify_languages

__all__ = ["fit_language_model", "identify_languages"]
