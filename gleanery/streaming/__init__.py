"""Incremental streaming jobs that process the new data in a landing directory, then stop.

Late data is always accepted, so no watermark can bound streaming state keyed by price row or
file. Those jobs use their own output table as state instead.
"""
