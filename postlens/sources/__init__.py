"""Readers and writers: the feed, the word lists and the stored result tables."""
