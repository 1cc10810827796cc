"""Brute-force reference implementations in plain Python that share no code with the library.

They use all-pairs comparisons and route over the full turn table, so they independently verify the
library's grids, windows and graph reductions.
"""
