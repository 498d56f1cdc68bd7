"""Query plan helpers that keep jobs balanced and fault-tolerant under data skew."""
