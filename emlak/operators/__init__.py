"""DataFrame-in, DataFrame-out operators of the listing, model and quote jobs."""
