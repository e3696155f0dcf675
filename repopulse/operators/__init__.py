"""DataFrame-in, DataFrame-out operators: flattening, snapshots, staging,
metrics, quality rules, reports and the merge model's steps."""
