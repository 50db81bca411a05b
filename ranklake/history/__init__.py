"""Views, data quality checks and incremental tables over the history of extracted records (``listing_rows``)."""
