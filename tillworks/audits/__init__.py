"""Data quality audits of raw feeds, rows dropped during cleaning and the resulting silver tables."""
