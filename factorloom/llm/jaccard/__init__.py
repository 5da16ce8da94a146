"""Exact Jaccard similarity self-join of documents on their word shingles."""

from factorloom.llm.jaccard.join import drop_near_duplicates, similarity_components

__all__ = ["drop_near_duplicates", "similarity_components"]
