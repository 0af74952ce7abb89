"""File ingestion: typed loads, upserts into stored tables, and an error log of unreadable files."""
