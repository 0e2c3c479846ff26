"""Job plans: loading, reports, table storage and end-to-end runs."""
