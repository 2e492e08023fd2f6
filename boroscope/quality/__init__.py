"""Data quality audits of each feed: dropped rows, unparseable values and normalised spellings."""
