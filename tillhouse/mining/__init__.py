"""Market basket analysis of finished orders: product pairs, frequent itemsets and the co-purchase graph."""
