"""Reusable DataFrame operators: dense ids, top-k, ordered concatenation, keyed views, scaling."""
