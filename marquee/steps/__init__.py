"""Run individual steps of the daily pipeline against a data directory.

Use these to debug a published value by inspecting the intermediate rows at each stage. They call the same
functions as the jobs and contain no business logic of their own.
"""
