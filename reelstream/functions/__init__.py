"""Column expressions: cleaning, exact rounding, labels, time and window reducers.

Building an expression takes many JVM calls, so large and frequently used ones are cached.
"""
