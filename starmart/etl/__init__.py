"""Clean raw order records and transform them into a star schema."""
