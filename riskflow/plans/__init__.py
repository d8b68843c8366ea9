"""Rules, reports and incremental runs composed from the operators."""
