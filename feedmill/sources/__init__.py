"""Readers and writers: pipeline tables, the landing folder and feed endpoints."""
