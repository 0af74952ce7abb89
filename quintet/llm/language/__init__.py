"""Identify the languages of documents, including mixed-language documents."""
