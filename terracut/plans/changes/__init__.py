"""Compare releases and apply incremental updates between them."""
