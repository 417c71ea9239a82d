"""Jobs over a folder of raw tables, one function per query."""
