"""Row-level functions: column expressions, plus small Arrow UDFs where Spark has no built-in.

Large expressions are built as SQL strings. Spark parses a string in one call, whereas every
operator on a Python ``Column`` is a JVM round trip, which can add seconds to building a plan.
"""
