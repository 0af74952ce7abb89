"""Write web pages to WARC archives, read them back, and index their captures by URL and time."""
