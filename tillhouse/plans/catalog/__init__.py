"""Category and price jobs that build a unified taxonomy and price table from sources with no shared IDs."""
