"""DataFrame-in, DataFrame-out operators of the contest, grouped by flow."""
