"""Table operators, one module per domain.

``relational``      top-k, per-group top-k, distributed ranks and running sums,
                    checked broadcasts, keyed and random splits, dense id tables
``integers``        strict parsing of integer lines and their statistics
``records``         positional ``;`` records, tallies per name, word counts
``posts``           nested social posts: projections, top-k groups, report
``baskets``         baskets, FP-growth itemsets, rules, basket completion
``classification``  features, label index, elastic-net fits, exact AUC, sweep
``clustering``      character bigrams, hashed counts, k-means pipeline
``ratings``         ``::`` rating and catalog lines
``recommendation``  summaries, splits, cold pairs, ALS fits, top-N lists
"""
