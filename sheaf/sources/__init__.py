"""Readers for text, delimited, CSV and JSON Lines inputs."""
