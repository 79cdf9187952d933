"""DataFrame-in, DataFrame-out operators over the (ticker, date) price panel."""
