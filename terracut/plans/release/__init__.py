"""Release pipeline stages: extract, publish, crawl, load and query."""
