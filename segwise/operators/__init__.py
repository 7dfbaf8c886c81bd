"""DataFrame-level operators: loading, metrics, quantiles, scoring, reports."""
