"""Text corpus preparation for language model training.

Operators take DataFrames, read only the columns they specify and return only their own output
columns, which avoids name collisions. Nothing else in the library depends on this package.
"""
