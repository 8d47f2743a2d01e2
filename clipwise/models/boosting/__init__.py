"""Second-order gradient-boosted trees with capabilities that MLlib's boosting lacks.

Supports a pairwise ranking loss, leaf regularisation, missing values, and fitting hundreds of
models in shared passes over the data. :mod:`.blocks`, :mod:`.training` and :mod:`.search` define
the Spark jobs; the other modules contain the numerical routines that tasks run on each block.

Binning uses exact counts, rows are sampled by a hash of their values, and derivatives are summed
without rounding error. Training is therefore deterministic for given data and parameters.
"""
