"""Main-content extraction from web pages. See :mod:`.extraction` for the operators."""
