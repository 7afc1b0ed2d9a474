"""Publisher-agnostic DataFrame operators.

All operators assume keys may be heavily skewed: they pre-aggregate before shuffling and check
a group's size before processing it in a single task.
"""
