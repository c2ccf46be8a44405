"""Boosted-tree models: fitting, storage, scoring, explanation and evaluation."""
