"""Declared schemas and readers of the input tables."""

from mailtrail.sources.tables import (
    ARTICLE_AUTHORS,
    DOI_LIST,
    FETCH_LOG,
    LANDING_PAGES,
    OA_METADATA,
    PDF_PAGES,
    Tables,
    read_table,
)

__all__ = ["ARTICLE_AUTHORS", "DOI_LIST", "FETCH_LOG", "LANDING_PAGES", "OA_METADATA", "PDF_PAGES", "Tables", "read_table"]
