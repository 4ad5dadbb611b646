"""Readers: trip files, REST feeds and databases."""
