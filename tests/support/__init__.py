"""Shared test utilities: input builders, brute-force reference implementations and comparison helpers."""
