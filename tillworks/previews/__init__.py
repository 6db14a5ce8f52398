"""Individual pipeline steps, run in isolation on full feeds without writing any output.

Use them to inspect a step's result when a metric looks wrong, or to preview the effect of a
rule change before a refresh applies it.
"""
