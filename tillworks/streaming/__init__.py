"""Structured Streaming jobs that can be safely stopped and restarted at any time.

Jobs take streaming DataFrames with a feed's columns; `inputs` creates these from landing directories.
"""
