"""DataFrame-to-DataFrame operators: cleaning, checks, KPIs and reports."""
