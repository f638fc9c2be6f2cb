"""Spatial partitioning, shared by the neighbour search, DBSCAN and Ward clustering."""
