"""DataFrame operators for parsing, attribute scoring, tree training, pruning and rule extraction."""
