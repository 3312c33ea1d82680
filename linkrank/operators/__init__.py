"""DataFrame building blocks: extraction, graph statistics, skew handling and ranking."""
