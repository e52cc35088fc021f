"""Jobs of the four analysis domains: ``realty``, ``startups``, ``books`` and ``tickets``,
plus ``recommendations`` across them. Each job takes ``(spark, folder_with_tables)``."""
