"""Generic DataFrame operators: cleansing, deduplication and validity ranges,
surrogate keys, skew-aware joins, data-quality checks, exploration, trends and
bands.  They know no column names of the sales warehouse."""
