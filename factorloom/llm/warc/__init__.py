"""Web archives that store pages as WARC records, with a two-level index that locates any capture in two range reads."""

from factorloom.llm.warc.archive import Archive, resolve_revisits, write_archive

__all__ = ["Archive", "resolve_revisits", "write_archive"]
