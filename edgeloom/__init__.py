"""edgeloom: rating-graph preparation, sampling and scoring as Spark DataFrame jobs.

The library takes a table of user-item ratings and a dense item x tag relevance grid and turns
them into a typed, weighted bipartite graph: it selects the most active users, numbers nodes
densely, rescales ratings to integer labels, completes and fills item features, splits edges
without leakage, samples k-hop neighbourhoods, propagates neighbour features and fits, applies and
evaluates rating predictors. Every step is a lazy DataFrame plan that stays distributed.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
