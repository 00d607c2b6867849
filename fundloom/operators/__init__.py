"""DataFrame-to-DataFrame operators. Each processes all funds, portfolios and dates in one plan.

Window partitions and collected arrays are always bounded: by the calendar (one row per date of a
series), by the contents of one input row (the members of a scheme) or by a parameter (a number of
paths). Unbounded groups, such as a fund's position lines or a portfolio's holdings, are reduced
with partial aggregation and joined using the salted joins in ``skew``.
"""
