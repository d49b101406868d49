"""Structured Streaming jobs that process files as they arrive.

Each ``start_`` function returns a running query. By default it processes the available files and stops;
calling it again with the same checkpoint resumes where it left off.
"""
