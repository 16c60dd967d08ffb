"""Analytics reports, implemented as DataFrame transformations.

Parameters are named after their input tables. Raw extracts are supported: duplicate rows are counted once, and ids
are joined on exact equality.
"""
