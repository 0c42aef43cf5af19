"""Distributed algorithms shared by multiple jobs."""
