"""DataFrame -> DataFrame operators: rules, enrichment, audits, profiles, sketches."""
