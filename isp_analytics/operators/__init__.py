"""DataFrame-to-DataFrame operators: reports, lookups, writes, maintenance, checks, series."""
