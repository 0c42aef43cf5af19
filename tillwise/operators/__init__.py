"""Batch jobs: exploration, sessions, features, sales reports, demand models and recommenders."""
