"""Named queries. Each takes a session and the place where the inputs lie, and returns one DataFrame.

A query leaves nothing behind but intermediate results in the shared folder. ``chargetrace.jobs`` holds the entry points
that write outputs. Where SQL can state a query's result, ``sql/<name>.sql`` does, and the tests compare the two.
"""
