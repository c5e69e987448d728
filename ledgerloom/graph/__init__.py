"""Payment graph algorithms built on iterative joins and aggregations. Reliable checkpoints truncate lineage."""
