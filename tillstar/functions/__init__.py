"""Column expressions that use only Spark built-in functions.

None of them raises on malformed input or depends on ANSI mode or the session time zone.
"""
