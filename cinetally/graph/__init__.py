"""Iterative scoring and clustering algorithms on the bipartite user-movie rating graph."""
