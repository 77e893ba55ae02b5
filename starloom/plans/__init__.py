"""The sales warehouse: silver cleansing jobs, gold star schema, reports,
analytics, data-quality suites and layer loads, composed from the generic
operators."""
