"""Small NumPy routines that run inside tasks, on inputs that Spark has already reduced.

Spark handles the work that scales with the data: joining, aligning, aggregating and partitioning
into bounded work units. A kernel processes one unit, such as a 6x6 system or one block of paths.
"""
