"""Native column expressions: no shuffles, I/O or Python UDFs."""
