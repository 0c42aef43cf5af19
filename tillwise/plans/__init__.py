"""Scheduled pipelines that chain several jobs: the full refresh and the dashboard refresh."""
