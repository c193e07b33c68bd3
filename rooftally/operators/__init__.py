"""DataFrame operators on sold and listing records.

Each operator parses the columns it needs if they are still strings, so it accepts both raw landed
records and typed stage datasets.
"""
