"""Migration utilities for consumers whose historical data came from the legacy extract.

Nothing else in the library depends on this package; it can be removed once they have migrated.
"""
