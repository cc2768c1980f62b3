"""Graph algorithms over grid cells connected by trips.

Trips are aggregated into edges once. Iterations leave the edges in place and move only per-cell
values, whose count is bounded by the grid size. Those values are checkpointed every few steps.
"""
