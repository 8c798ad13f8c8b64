"""DataFrame-to-DataFrame operators shared by the historical queries and the streaming jobs.

Operators never read the system clock. They use event time from the ``timestamp`` column and, for
snapshots, an explicit ``as_of_ms``.
"""
