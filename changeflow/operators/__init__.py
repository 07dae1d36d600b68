"""DataFrame operators: change capture, keyed and wide-column tables, logs."""
