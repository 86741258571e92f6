"""DataFrame operators.

``lookup``, ``ordered``, ``packing`` and ``graph`` are domain-agnostic joins, windows and iterative
algorithms that tolerate data skew, even when one key holds a third of all rows. The other modules
build the ingestion, enrichment and serving steps on top of them.
"""
