"""Analysis of the topics, imports and data sources of notebooks and Markdown files across code repositories."""
