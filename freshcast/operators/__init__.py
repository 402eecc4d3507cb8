"""DataFrame building blocks: clean lines, demand, pairs and affinity, features, ranks, metrics."""
