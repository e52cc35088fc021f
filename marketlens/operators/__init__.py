"""Generic DataFrame operators that take column names as arguments.

Modules: ``explore`` (profiles, value counts, key and reference checks,
coverage), ``clean`` (rule filters, text and type cleaning, deduplication,
filling, outliers, bands, splits, unpivot), ``assemble`` (enrichment, as-of
rates, datasets), ``market``, ``funding``, ``usage``, ``preferences``,
``inference`` (hypothesis tests), ``marts`` (dashboard tables, refresh,
pivots, histograms, box plots, recommendations), ``graph`` (ownership
chains) and ``ordered`` (skew-safe quantiles, sequences and prefix sums).
"""
