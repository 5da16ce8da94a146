"""PII detection using strict regex patterns, plus a trained tagger for the formats they miss."""

from factorloom.llm.pii.detection import find_personal_data, redact, train_tagger

__all__ = ["find_personal_data", "redact", "train_tagger"]
