"""Readers for the landed feeds and the airport list, and writers for the tables."""
