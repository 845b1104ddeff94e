"""DataFrame models: success prediction, clustering, additive effects, k-NN and metric search."""
