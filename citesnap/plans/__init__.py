"""Whole jobs that store tables: snapshot store, archives, issue-day store and the daily run."""
