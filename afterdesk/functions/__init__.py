"""Column expressions for the desk's identifiers, timestamps and free text.

All use built-in Spark functions, return null for null or unparseable input unless documented
otherwise, and are independent of the session time zone and ANSI mode.
"""
