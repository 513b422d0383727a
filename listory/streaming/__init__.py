"""Incremental loading of a feed folder that keeps receiving files."""
