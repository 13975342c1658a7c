"""Readers and writers: line-oriented text files and the landed-lines table."""
