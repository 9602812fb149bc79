"""Operators that prepare a text corpus for training language models.

=====================  ==========================================================================
``quality``            line-level quality scoring with a conditional random field
``language``           language identification with error-correcting output codes
``minhash``            near-duplicate text detection with one-permutation MinHash
``embedding_dedup``    near-duplicate vector detection with E8 lattice hashing
``kd_search``          exact top-k inner-product search in KD-trees
``secret_scan``        credential detection with patterns and character-level Markov models
``url_filter``         URL filtering with rules and gradient-boosted trees
``mixing``             source mixing to exact token budgets
``bpe``                byte-level BPE encoding and decoding
``token_rollup``       token totals updated incrementally from signed deltas
``model_store``        versioned storage of trained models for downstream jobs
``queries``            entry points that apply these operators to a directory of corpus tables
=====================  ==========================================================================

Operators that add columns overwrite input columns of the same name and preserve all others.
Nothing else in :mod:`gaintree` depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
