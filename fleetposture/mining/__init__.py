"""Data mining on the inventory: device entity resolution, frequent itemsets, clustering and prediction."""
