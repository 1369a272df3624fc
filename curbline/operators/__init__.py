"""DataFrame operators that Spark lacks: spatial joins, matching, clustering and skew handling."""
