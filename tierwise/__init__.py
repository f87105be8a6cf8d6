"""Access-driven storage tiering on Spark.

File accesses are logged, folded into one state row per inode, scored,
classified into storage pools by a frequency or recency policy, drained as
a prioritised migration queue, and the movers' outcomes are merged back.
Every operator is a DataFrame function with an explicit evaluation time.
"""

__version__ = "0.1.0"
