"""Shared file system utilities: directories, JSON metadata files and scratch storage for intermediate results."""
