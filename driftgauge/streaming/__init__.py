"""Monitors that keep their results current while snapshot files and feed updates arrive.

Each is a ``StreamJob`` that can be started on any stream, with a function of a session and a
source that feeds it an input table. Given a ``folder``, the function keeps its state there and takes
in only what is new; without one it replays the whole table. No row is ever too late, and results
depend on neither the order of arrival nor the batch boundaries.
"""
