"""Data sources and sinks: releases, extracts, catalog tables, results and scratch storage."""
